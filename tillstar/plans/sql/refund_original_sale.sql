, lines AS (
  SELECT sale_id, customer_email, sku, transaction_date, transaction_type
  FROM sales JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
)
SELECT r.sale_id AS refund_sale_id,
       arg_max(s.sale_id, (s.transaction_date, s.sale_id)) AS original_sale_id,
       CAST(date_diff('day', CAST(max(s.transaction_date) AS DATE), CAST(any_value(r.transaction_date) AS DATE)) AS INTEGER) AS days_between
FROM lines r
LEFT JOIN lines s ON s.transaction_type = 'Sale' AND s.customer_email = r.customer_email AND s.sku = r.sku
                  AND s.transaction_date <= r.transaction_date
WHERE r.transaction_type = 'Refund'
GROUP BY r.sale_id
