, ordered AS (
  SELECT s.*, f.arrived_at FROM staged s LEFT JOIN extract_files f USING (file_id)
), firsts AS (
  SELECT arg_min(src_pos, (arrived_at, file_id, src_pos)) AS first_pos, arg_min(file_id, (arrived_at, file_id, src_pos)) AS first_file,
         min((arrived_at, file_id)) AS first_order
  FROM ordered GROUP BY transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount,
       customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province,
       customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager,
       sku, product_name, category, sub_category, unit_price, cost_price, supplier, qty, line_amount,
       stock_on_hand, reorder_threshold
), per AS (
  SELECT first_file AS file_id, first_order, c.store_name, count(*) AS n,
         sum(CAST(c.line_amount AS DECIMAL(18, 2))) AS amount
  FROM firsts JOIN cleaned_all c ON c.src_pos = firsts.first_pos GROUP BY 1, 2, 3
)
SELECT file_id, store_name,
       CAST(sum(n) OVER (PARTITION BY store_name ORDER BY first_order) AS BIGINT) AS total_lines,
       CAST(coalesce(sum(amount) OVER (PARTITION BY store_name ORDER BY first_order), 0) AS DOUBLE) AS total_revenue
FROM per
