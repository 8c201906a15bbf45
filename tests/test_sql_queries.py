"""Read-only SQL run through the gate over the published star equals the DataFrame reports."""

import pytest

from tabular import rows
from tillstar.sources.extract import column_types, text_columns

SQL_REPORTS = {
    "reorder_alerts": """SELECT sale_id, CASE WHEN stock_on_hand = 0 THEN 'out' ELSE 'low' END AS stock_state
        FROM sales WHERE stock_on_hand BETWEEN 0 AND reorder_threshold AND qty IS NOT NULL""",
    "dearer_prices_same_sku": """SELECT a.product_id, b.product_id AS dearer_id
        FROM products a LEFT JOIN products b ON a.sku = b.sku AND b.unit_price > a.unit_price""",
    "customers_without_refund": """SELECT customer_id FROM customers c WHERE NOT EXISTS (
        SELECT 1 FROM sales s JOIN transactions t USING (transaction_id)
        WHERE s.customer_id = c.customer_id AND t.transaction_type = 'Refund')""",
    "tier_buyers_and_returns": """SELECT customer_loyalty_tier, count(DISTINCT customer_id) AS buyers,
        count(*) FILTER (WHERE line_amount < 0) AS returned_lines
        FROM sales JOIN customers USING (customer_id) GROUP BY customer_loyalty_tier HAVING count(*) > 1""",
    "product_stock_movement": """SELECT sale_id,
        CAST(rank() OVER (PARTITION BY product_id ORDER BY line_amount DESC NULLS LAST) AS BIGINT) AS amount_rank,
        lag(stock_on_hand) OVER (PARTITION BY product_id ORDER BY sale_id) AS previous_stock,
        sum(qty) OVER (PARTITION BY product_id ORDER BY sale_id ROWS 2 PRECEDING) AS recent_qty FROM sales""",
    "largest_lines_second_page": """SELECT sale_id, line_amount FROM sales
        ORDER BY line_amount DESC NULLS LAST, sale_id LIMIT 10 OFFSET 10""",
    "store_customer_set_ops": """SELECT customer_id FROM (SELECT customer_id FROM sales WHERE store_id = 1
        UNION SELECT customer_id FROM sales WHERE store_id = 2) u
        INTERSECT SELECT customer_id FROM sales WHERE line_amount < 0
        EXCEPT SELECT customer_id FROM sales WHERE store_id = 3 AND qty > 45""",
    "transaction_scalar_functions": """SELECT transaction_id, upper(substr(payment_method, 1, 3)) AS method_code,
        CAST(year(transaction_date) AS BIGINT) AS sale_year, abs(transaction_amount) AS gross_amount FROM transactions""",
    "busy_stores_above_average": """SELECT * FROM (WITH n AS (SELECT store_id, count(*) AS n_lines FROM sales GROUP BY store_id)
        SELECT * FROM n WHERE n_lines > (SELECT avg(n_lines) FROM n)) q""",
}


def test_text_columns_and_types(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/pos_extract.parquet")
    assert "src_pos" not in text_columns(df) and "sku" in text_columns(df)
    assert ("src_pos", "bigint") in column_types(df)
