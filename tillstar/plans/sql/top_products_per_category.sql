SELECT category, CAST(rank AS INTEGER) AS rank, sku, n_lines, net_revenue FROM (
  SELECT category, sku, n_lines, net_revenue,
         row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, sku) AS rank
  FROM (SELECT category, sku, count(*) AS n_lines,
               coalesce(CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS net_revenue
        FROM sales JOIN products USING (product_id) WHERE sku IS NOT NULL GROUP BY category, sku))
WHERE rank <= 5
