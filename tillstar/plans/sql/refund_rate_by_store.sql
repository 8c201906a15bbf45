SELECT store_name, count(*) AS n_lines,
       count(*) FILTER (WHERE transaction_type = 'Refund') AS refund_lines,
       count(*) FILTER (WHERE transaction_type = 'Refund') / count(*) AS refund_share,
       coalesce(CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) FILTER (WHERE transaction_type = 'Refund') AS DOUBLE), 0.0) AS refund_amount
FROM sales JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
GROUP BY store_name
