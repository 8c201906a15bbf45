, skus AS (SELECT sku FROM sales JOIN products USING (product_id) WHERE sku IS NOT NULL)
SELECT sku, count(*) AS approx_lines FROM skus
GROUP BY sku HAVING count(*) >= 0.01 * (SELECT count(*) FROM skus)
