, active AS (
  SELECT DISTINCT customer_email, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM sales JOIN customers USING (customer_id) JOIN transactions USING (transaction_id)
  WHERE customer_email IS NOT NULL AND transaction_date IS NOT NULL
), cohort AS (SELECT customer_email, min(month) AS cohort_month FROM active GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_customers,
       (SELECT count(*) FROM cohort c2 WHERE c2.cohort_month = cohort.cohort_month) AS cohort_size
FROM active JOIN cohort USING (customer_email)
GROUP BY cohort_month, months_since
