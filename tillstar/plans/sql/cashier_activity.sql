SELECT store_name, cashier_name, count(DISTINCT transaction_id) AS n_transactions, count(*) AS n_lines,
       coalesce(CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS net_revenue,
       count(*) FILTER (WHERE transaction_type = 'Refund') AS refund_lines
FROM sales JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
GROUP BY store_name, cashier_name
