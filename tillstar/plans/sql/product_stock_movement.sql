SELECT sale_id, CAST(rank() OVER (PARTITION BY product_id ORDER BY line_amount DESC NULLS LAST) AS BIGINT) AS amount_rank,
       lag(stock_on_hand) OVER (PARTITION BY product_id ORDER BY sale_id) AS previous_stock,
       sum(qty) OVER (PARTITION BY product_id ORDER BY sale_id ROWS 2 PRECEDING) AS recent_qty
FROM sales
