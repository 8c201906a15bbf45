, bought AS (
  SELECT DISTINCT store_region, CAST(date_trunc('month', transaction_date) AS DATE) AS month, customer_email
  FROM sales JOIN customers USING (customer_id) JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
  WHERE trim(customer_email) != '' AND transaction_date IS NOT NULL
), months AS (SELECT DISTINCT month FROM bought)
SELECT GROUPING(store_region) = 1 AS all_regions, store_region, f.month AS from_month, t.month AS to_month, count(DISTINCT customer_email) AS customers
FROM months f JOIN months t ON f.month <= t.month JOIN bought b ON b.month BETWEEN f.month AND t.month
GROUP BY GROUPING SETS ((store_region, f.month, t.month), (f.month, t.month))
