, bought AS (
  SELECT sale_id, customer_email, transaction_date, line_amount
  FROM sales JOIN customers USING (customer_id) JOIN transactions USING (transaction_id)
  WHERE trim(customer_email) != '' AND transaction_date IS NOT NULL
)
SELECT a.sale_id, a.customer_email, a.transaction_date, count(*) AS lines_28d, coalesce(round(sum(b.line_amount), 2), 0.0) AS spend_28d
FROM bought a JOIN bought b ON a.customer_email = b.customer_email
  AND b.transaction_date <= a.transaction_date AND b.transaction_date > a.transaction_date - INTERVAL 28 DAY
GROUP BY a.sale_id, a.customer_email, a.transaction_date
