, lines AS (
  SELECT sale_id, store_name, sku, transaction_date, qty, supplier, cost_price, stock_on_hand, reorder_threshold
  FROM sales JOIN stores USING (store_id) JOIN products USING (product_id) JOIN transactions USING (transaction_id)
  WHERE store_name IS NOT NULL AND sku IS NOT NULL AND transaction_date IS NOT NULL
), low AS (
  SELECT store_name, sku, transaction_date AS as_of, stock_on_hand, reorder_threshold FROM lines WHERE stock_on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_name, sku ORDER BY transaction_date DESC, sale_id DESC) = 1
), needs AS (
  SELECT store_name, sku, l.stock_on_hand, l.reorder_threshold,
         (SELECT supplier FROM lines s WHERE s.store_name = l.store_name AND s.sku = l.sku AND trim(supplier) != ''
          ORDER BY transaction_date DESC, sale_id DESC LIMIT 1) AS supplier,
         (SELECT cost_price FROM lines s WHERE s.store_name = l.store_name AND s.sku = l.sku AND cost_price IS NOT NULL
          ORDER BY transaction_date DESC, sale_id DESC LIMIT 1) AS cost_price,
         greatest(0, coalesce((SELECT sum(qty) FROM lines s WHERE s.store_name = l.store_name AND s.sku = l.sku
          AND CAST(transaction_date AS DATE) BETWEEN CAST(as_of AS DATE) - 27 AND CAST(as_of AS DATE)), 0)) AS units_28d
  FROM low l WHERE l.stock_on_hand <= l.reorder_threshold
)
SELECT store_name, sku, supplier, units_28d, CAST(ceil(reorder_threshold + units_28d - stock_on_hand) AS BIGINT) AS order_units, cost_price,
       ceil(reorder_threshold + units_28d - stock_on_hand) * cost_price AS order_value
FROM needs
