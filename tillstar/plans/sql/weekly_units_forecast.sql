, weekly AS (
  SELECT store_name, sku, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, sum(qty) AS units
  FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
  WHERE transaction_date IS NOT NULL AND store_name IS NOT NULL AND sku IS NOT NULL
  GROUP BY ALL
), aged AS (
  SELECT *, CAST(date_diff('day', week_start, (SELECT max(week_start) FROM weekly)) / 7 AS INTEGER) AS age,
         (SELECT max(week_start) FROM weekly) AS last_week
  FROM weekly
)
SELECT store_name, sku, CAST(any_value(last_week) + INTERVAL 7 DAY AS DATE) AS forecast_week,
       sum(coalesce(units, 0.0) * pow(0.7, age)) / any_value((SELECT sum(pow(0.7, k)) FROM range((SELECT max(age) + 1 FROM aged)) t(k))) AS forecast_units,
       sum(CASE WHEN age < 4 THEN coalesce(units, 0.0) ELSE 0.0 END) / 4 AS trailing_4w_mean,
       count(*) AS weeks_with_sales,
       sum(CASE WHEN age = 0 THEN coalesce(units, 0.0) ELSE 0.0 END) AS last_week_units
FROM aged
GROUP BY store_name, sku
