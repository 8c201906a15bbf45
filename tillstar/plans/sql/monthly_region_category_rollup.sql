SELECT CAST(CASE grouping(sale_month, store_region, category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       sale_month, store_region, category, count(*) AS n_lines,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, store_region, category, line_amount
      FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id))
GROUP BY ROLLUP (sale_month, store_region, category)
