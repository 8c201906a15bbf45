SELECT store_name, store_manager, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen, count(*) AS n_lines
FROM sales JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
WHERE store_name IS NOT NULL
  AND store_name IN (SELECT store_name FROM sales JOIN stores USING (store_id) WHERE store_name IS NOT NULL
                     GROUP BY store_name HAVING count(DISTINCT coalesce(store_manager, chr(0) || 'null')) >= 2)
GROUP BY store_name, store_manager
