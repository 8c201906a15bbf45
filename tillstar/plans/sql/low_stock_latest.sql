SELECT store_name, sku, transaction_date AS as_of, stock_on_hand, reorder_threshold FROM (
  SELECT store_name, sku, transaction_date, stock_on_hand, reorder_threshold,
         row_number() OVER (PARTITION BY store_name, sku ORDER BY transaction_date DESC, sale_id DESC) AS rn
  FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
  WHERE store_name IS NOT NULL AND sku IS NOT NULL AND transaction_date IS NOT NULL AND stock_on_hand IS NOT NULL)
WHERE rn = 1 AND reorder_threshold IS NOT NULL AND stock_on_hand <= reorder_threshold
