, per AS (
  SELECT customer_email, store_name, count(*) AS n
  FROM sales JOIN customers USING (customer_id) JOIN stores USING (store_id)
  WHERE customer_email IS NOT NULL AND store_name IS NOT NULL GROUP BY ALL
)
SELECT customer_email, count(*) AS n_stores, arg_min(store_name, (-n, store_name)) AS main_store,
       max(n) / sum(n) AS main_share
FROM per GROUP BY customer_email HAVING count(*) >= 2
