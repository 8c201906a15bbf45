SELECT customer_email, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(*) AS n_lines, count(DISTINCT transaction_id) AS n_transactions,
       count(DISTINCT store_name) AS stores_visited,
       coalesce(CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS net_spend
FROM sales JOIN customers USING (customer_id) JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
WHERE customer_email IS NOT NULL
GROUP BY customer_email
