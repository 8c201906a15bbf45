SELECT sku, unit_price, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen, count(*) AS n_lines
FROM sales JOIN products USING (product_id) JOIN transactions USING (transaction_id)
WHERE sku IS NOT NULL AND unit_price IS NOT NULL
  AND sku IN (SELECT sku FROM sales JOIN products USING (product_id)
              WHERE sku IS NOT NULL AND unit_price IS NOT NULL
              GROUP BY sku HAVING count(DISTINCT unit_price) >= 2)
GROUP BY sku, unit_price
