, lines AS (
  SELECT store_name, sku, CAST(transaction_date AS DATE) AS day, qty
  FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
  WHERE store_name IS NOT NULL AND sku IS NOT NULL AND transaction_date IS NOT NULL
), bound AS (
  SELECT CAST(date_trunc('week', max(day) + INTERVAL 1 DAY) AS DATE) AS stop FROM lines
), weekly AS (
  SELECT store_name, sku, CAST(date_trunc('week', day) AS DATE) AS week_start, coalesce(sum(qty), 0) AS units
  FROM lines, bound WHERE day < stop GROUP BY ALL
), earlier AS (
  SELECT weekly.*, CAST(date_diff('day', week_start, max(week_start) OVER ()) / 7 AS INTEGER) AS age
  FROM weekly, bound WHERE week_start < stop - INTERVAL 28 DAY
), forecast AS (
  SELECT store_name, sku, sum(units * pow(0.7, age)) / any_value((SELECT sum(pow(0.7, k)) FROM range((SELECT max(age) + 1 FROM earlier)) t(k))) AS guess
  FROM earlier GROUP BY store_name, sku
), expected AS (
  SELECT s.store_name, s.sku, coalesce(guess, 0) AS guess, coalesce(a.units, 0) AS actual, coalesce(b.units, 0) AS before
  FROM (SELECT DISTINCT store_name, sku FROM weekly) s CROSS JOIN range(1, 5) w(back) CROSS JOIN bound
  LEFT JOIN forecast f ON f.store_name = s.store_name AND f.sku = s.sku
  LEFT JOIN weekly a ON a.store_name = s.store_name AND a.sku = s.sku AND a.week_start = stop - CAST(7 * back AS INTEGER)
  LEFT JOIN weekly b ON b.store_name = s.store_name AND b.sku = s.sku AND b.week_start = stop - 35
)
SELECT store_name, count(DISTINCT sku) AS n_series, sum(actual) AS actual_units, sum(guess) AS forecast_units,
       sum(abs(guess - actual)) AS abs_error, sum(pow(guess - actual, 2)) AS squared_error, sum(pow(before - actual, 2)) AS naive_squared_error
FROM expected GROUP BY store_name
