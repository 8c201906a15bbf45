SELECT sku, sum(qty) AS units, CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(line_amount AS DECIMAL(20, 4)) - CAST(qty AS DECIMAL(20, 4)) * CAST(cost_price AS DECIMAL(20, 4)))
            FILTER (WHERE qty IS NOT NULL AND line_amount IS NOT NULL AND cost_price IS NOT NULL) AS DOUBLE) AS margin,
       CAST(sum(CAST(line_amount AS DECIMAL(20, 4)) - CAST(qty AS DECIMAL(20, 4)) * CAST(cost_price AS DECIMAL(20, 4)))
            FILTER (WHERE qty IS NOT NULL AND line_amount IS NOT NULL AND cost_price IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(CAST(line_amount AS DECIMAL(20, 4)))
            FILTER (WHERE qty IS NOT NULL AND line_amount IS NOT NULL AND cost_price IS NOT NULL) AS DOUBLE), 0) AS margin_share
FROM sales JOIN products USING (product_id)
WHERE sku IS NOT NULL
GROUP BY sku
