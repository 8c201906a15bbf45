SELECT store_region, category, count(*) AS n_lines,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
FROM sales JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY store_region, category
ORDER BY net_revenue DESC, store_region, category
