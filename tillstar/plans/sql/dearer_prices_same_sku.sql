SELECT a.product_id, b.product_id AS dearer_id
FROM products a LEFT JOIN products b ON a.sku = b.sku AND b.unit_price > a.unit_price
