, baskets AS (
  SELECT DISTINCT transaction_id, sku FROM sales JOIN products USING (product_id) JOIN transactions USING (transaction_id)
  WHERE sku IS NOT NULL AND transaction_type = 'Sale'
), counts AS (SELECT sku, count(*) AS n FROM baskets GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets_together, any_value(ca.n) AS baskets_a, any_value(cb.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM baskets) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
JOIN counts ca ON ca.sku = a.sku JOIN counts cb ON cb.sku = b.sku
GROUP BY a.sku, b.sku
