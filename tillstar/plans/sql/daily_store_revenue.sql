SELECT store_name, CAST(transaction_date AS DATE) AS sale_date, count(*) AS n_lines, sum(qty) AS units,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
FROM sales JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
GROUP BY ALL
