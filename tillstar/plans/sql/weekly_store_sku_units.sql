SELECT store_name, sku, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, count(*) AS n_lines,
       sum(qty) AS units, CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
WHERE transaction_date IS NOT NULL AND store_name IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
