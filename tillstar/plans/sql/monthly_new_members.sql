, dated AS (SELECT customer_id, store_id, product_id, transaction_date
            FROM sales JOIN transactions USING (transaction_id) WHERE transaction_date IS NOT NULL)
SELECT 'customer' AS dimension, CAST(date_trunc('month', f) AS DATE) AS first_month, count(*) AS new_members
FROM (SELECT customer_id, min(transaction_date) AS f FROM dated GROUP BY 1) GROUP BY 2
UNION ALL
SELECT 'store', CAST(date_trunc('month', f) AS DATE), count(*) FROM (SELECT store_id, min(transaction_date) AS f FROM dated GROUP BY 1) GROUP BY 2
UNION ALL
SELECT 'product', CAST(date_trunc('month', f) AS DATE), count(*) FROM (SELECT product_id, min(transaction_date) AS f FROM dated GROUP BY 1) GROUP BY 2
