, inference AS (
SELECT 'transaction_date' AS column_name, count(transaction_date) AS present,
       count(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT regexp_full_match(regexp_replace(transaction_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'payment_method' AS column_name, count(payment_method) AS present,
       count(*) FILTER (WHERE payment_method IS NOT NULL AND NOT regexp_full_match(regexp_replace(payment_method, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'cashier_name' AS column_name, count(cashier_name) AS present,
       count(*) FILTER (WHERE cashier_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(cashier_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'transaction_amount' AS column_name, count(transaction_amount) AS present,
       count(*) FILTER (WHERE transaction_amount IS NOT NULL AND NOT regexp_full_match(regexp_replace(transaction_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'transaction_discount' AS column_name, count(transaction_discount) AS present,
       count(*) FILTER (WHERE transaction_discount IS NOT NULL AND NOT regexp_full_match(regexp_replace(transaction_discount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_first_name' AS column_name, count(customer_first_name) AS present,
       count(*) FILTER (WHERE customer_first_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_first_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_last_name' AS column_name, count(customer_last_name) AS present,
       count(*) FILTER (WHERE customer_last_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_last_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_email' AS column_name, count(customer_email) AS present,
       count(*) FILTER (WHERE customer_email IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_email, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_phone' AS column_name, count(customer_phone) AS present,
       count(*) FILTER (WHERE customer_phone IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_phone, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_city' AS column_name, count(customer_city) AS present,
       count(*) FILTER (WHERE customer_city IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_province' AS column_name, count(customer_province) AS present,
       count(*) FILTER (WHERE customer_province IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_loyalty_tier' AS column_name, count(customer_loyalty_tier) AS present,
       count(*) FILTER (WHERE customer_loyalty_tier IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_loyalty_tier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'customer_since' AS column_name, count(customer_since) AS present,
       count(*) FILTER (WHERE customer_since IS NOT NULL AND NOT regexp_full_match(regexp_replace(customer_since, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'store_name' AS column_name, count(store_name) AS present,
       count(*) FILTER (WHERE store_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(store_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'store_city' AS column_name, count(store_city) AS present,
       count(*) FILTER (WHERE store_city IS NOT NULL AND NOT regexp_full_match(regexp_replace(store_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'store_province' AS column_name, count(store_province) AS present,
       count(*) FILTER (WHERE store_province IS NOT NULL AND NOT regexp_full_match(regexp_replace(store_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'store_region' AS column_name, count(store_region) AS present,
       count(*) FILTER (WHERE store_region IS NOT NULL AND NOT regexp_full_match(regexp_replace(store_region, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'store_manager' AS column_name, count(store_manager) AS present,
       count(*) FILTER (WHERE store_manager IS NOT NULL AND NOT regexp_full_match(regexp_replace(store_manager, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'sku' AS column_name, count(sku) AS present,
       count(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_full_match(regexp_replace(sku, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'product_name' AS column_name, count(product_name) AS present,
       count(*) FILTER (WHERE product_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(product_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'category' AS column_name, count(category) AS present,
       count(*) FILTER (WHERE category IS NOT NULL AND NOT regexp_full_match(regexp_replace(category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'sub_category' AS column_name, count(sub_category) AS present,
       count(*) FILTER (WHERE sub_category IS NOT NULL AND NOT regexp_full_match(regexp_replace(sub_category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'unit_price' AS column_name, count(unit_price) AS present,
       count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT regexp_full_match(regexp_replace(unit_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'cost_price' AS column_name, count(cost_price) AS present,
       count(*) FILTER (WHERE cost_price IS NOT NULL AND NOT regexp_full_match(regexp_replace(cost_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'supplier' AS column_name, count(supplier) AS present,
       count(*) FILTER (WHERE supplier IS NOT NULL AND NOT regexp_full_match(regexp_replace(supplier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'qty' AS column_name, count(qty) AS present,
       count(*) FILTER (WHERE qty IS NOT NULL AND NOT regexp_full_match(regexp_replace(qty, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'line_amount' AS column_name, count(line_amount) AS present,
       count(*) FILTER (WHERE line_amount IS NOT NULL AND NOT regexp_full_match(regexp_replace(line_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'stock_on_hand' AS column_name, count(stock_on_hand) AS present,
       count(*) FILTER (WHERE stock_on_hand IS NOT NULL AND NOT regexp_full_match(regexp_replace(stock_on_hand, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged
UNION ALL
SELECT 'reorder_threshold' AS column_name, count(reorder_threshold) AS present,
       count(*) FILTER (WHERE reorder_threshold IS NOT NULL AND NOT regexp_full_match(regexp_replace(reorder_threshold, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS unparseable
FROM staged)
SELECT column_name, present, unparseable, CASE WHEN unparseable = 0 THEN 'double' ELSE 'string' END AS inferred_type FROM inference
