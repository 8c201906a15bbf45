-- The star built from pos_extract, as DuckDB CTEs: staged lines, kept lines,
-- cleaned lines, the four dimensions and the sales fact. A query over the star
-- follows this text directly, or adds further CTEs after a leading comma.
WITH staged AS (
  SELECT src_pos, file_id, line_no,
    CASE WHEN transaction_date IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_date END AS transaction_date,
    CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
    CASE WHEN cashier_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cashier_name END AS cashier_name,
    CASE WHEN transaction_amount IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_amount END AS transaction_amount,
    CASE WHEN transaction_discount IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_discount END AS transaction_discount,
    CASE WHEN customer_first_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_first_name END AS customer_first_name,
    CASE WHEN customer_last_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_last_name END AS customer_last_name,
    CASE WHEN customer_email IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_email END AS customer_email,
    CASE WHEN customer_phone IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_phone END AS customer_phone,
    CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_city END AS customer_city,
    CASE WHEN customer_province IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_province END AS customer_province,
    CASE WHEN customer_loyalty_tier IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_loyalty_tier END AS customer_loyalty_tier,
    CASE WHEN customer_since IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_since END AS customer_since,
    CASE WHEN store_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE store_name END AS store_name,
    CASE WHEN store_city IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE store_city END AS store_city,
    CASE WHEN store_province IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE store_province END AS store_province,
    CASE WHEN store_region IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE store_region END AS store_region,
    CASE WHEN store_manager IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE store_manager END AS store_manager,
    CASE WHEN sku IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sku END AS sku,
    CASE WHEN product_name IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE category END AS category,
    CASE WHEN sub_category IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sub_category END AS sub_category,
    CASE WHEN unit_price IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN cost_price IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cost_price END AS cost_price,
    CASE WHEN supplier IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE supplier END AS supplier,
    CASE WHEN qty IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE qty END AS qty,
    CASE WHEN line_amount IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE line_amount END AS line_amount,
    CASE WHEN stock_on_hand IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE stock_on_hand END AS stock_on_hand,
    CASE WHEN reorder_threshold IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE reorder_threshold END AS reorder_threshold
  FROM pos_extract
),
kept AS (
  SELECT min(src_pos) AS first_src_pos, count(*) AS copies, transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province, customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager, sku, product_name, category, sub_category, unit_price, cost_price, supplier, qty, line_amount, stock_on_hand, reorder_threshold
  FROM staged GROUP BY ALL
),
trimmed AS (
  SELECT first_src_pos AS src_pos,
    regexp_replace(transaction_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_date,
    regexp_replace(payment_method, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS payment_method,
    regexp_replace(cashier_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cashier_name,
    regexp_replace(transaction_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_amount,
    regexp_replace(transaction_discount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_discount,
    regexp_replace(customer_first_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_first_name,
    regexp_replace(customer_last_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_last_name,
    regexp_replace(customer_email, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_email,
    regexp_replace(customer_phone, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_phone,
    regexp_replace(customer_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_city,
    regexp_replace(customer_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_province,
    regexp_replace(customer_loyalty_tier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_loyalty_tier,
    regexp_replace(customer_since, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_since,
    regexp_replace(store_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_name,
    regexp_replace(store_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_city,
    regexp_replace(store_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_province,
    regexp_replace(store_region, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_region,
    regexp_replace(store_manager, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_manager,
    regexp_replace(sku, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sku,
    regexp_replace(product_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_name,
    regexp_replace(category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category,
    regexp_replace(sub_category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sub_category,
    regexp_replace(unit_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS unit_price,
    regexp_replace(cost_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cost_price,
    regexp_replace(supplier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS supplier,
    regexp_replace(qty, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS qty,
    regexp_replace(line_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line_amount,
    regexp_replace(stock_on_hand, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stock_on_hand,
    regexp_replace(reorder_threshold, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reorder_threshold
  FROM kept
),
staged_dates AS (
  SELECT src_pos, file_id, transaction_date AS raw_transaction_date, customer_since AS raw_customer_since,
    coalesce(
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{8}') THEN try_strptime(t_transaction_date, '%Y%m%d') END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{8}') THEN try_strptime(t_transaction_date, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{8}') THEN try_strptime(t_transaction_date, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %b %Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %B %Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%b %d, %Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%B %d, %Y') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(t_transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_transaction_date, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_transaction_date, '%d/%m/%y')) < 2000 THEN try_strptime(t_transaction_date, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(t_transaction_date, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_transaction_date, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(t_transaction_date, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(t_transaction_date, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(t_transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_transaction_date, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(t_transaction_date, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(t_transaction_date, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(t_transaction_date, '%Y-%m-%dT%H:%M:%S')) AS parsed_transaction_date,
    coalesce(
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{8}') THEN try_strptime(t_customer_since, '%Y%m%d') END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{8}') THEN try_strptime(t_customer_since, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{8}') THEN try_strptime(t_customer_since, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %b %Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %B %Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%b %d, %Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%B %d, %Y') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(t_customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(t_customer_since, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_customer_since, '%d/%m/%y')) < 2000 THEN try_strptime(t_customer_since, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(t_customer_since, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_customer_since, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(t_customer_since, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(t_customer_since, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(t_customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(t_customer_since, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(t_customer_since, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(t_customer_since, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(t_customer_since, '%Y-%m-%dT%H:%M:%S')) AS parsed_customer_since
  FROM (SELECT *, regexp_replace(transaction_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_transaction_date, regexp_replace(customer_since, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_since FROM staged)
),
cleaned AS (
  SELECT src_pos,
    coalesce(
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S')) AS transaction_date,
    payment_method AS payment_method,
    cashier_name AS cashier_name,
    CASE WHEN regexp_full_match(transaction_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_amount AS DOUBLE) END AS transaction_amount,
    coalesce(CASE WHEN regexp_full_match(transaction_discount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_discount AS DOUBLE) END, 0.0) AS transaction_discount,
    coalesce(CASE WHEN customer_first_name = '' THEN '' ELSE list_aggregate(list_transform(regexp_extract_all(customer_first_name, '\p{L}+|\P{L}+'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), 'string_agg', '') END, 'unknown') AS customer_first_name,
    coalesce(CASE WHEN customer_last_name = '' THEN '' ELSE list_aggregate(list_transform(regexp_extract_all(customer_last_name, '\p{L}+|\P{L}+'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), 'string_agg', '') END, 'unknown') AS customer_last_name,
    lower(customer_email) AS customer_email,
    customer_phone AS customer_phone,
    customer_city AS customer_city,
    customer_province AS customer_province,
    coalesce(customer_loyalty_tier, 'Bronze') AS customer_loyalty_tier,
    coalesce(
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(customer_since, '%Y-%m-%dT%H:%M:%S')) AS customer_since,
    store_name AS store_name,
    store_city AS store_city,
    store_province AS store_province,
    store_region AS store_region,
    store_manager AS store_manager,
    sku AS sku,
    product_name AS product_name,
    category AS category,
    sub_category AS sub_category,
    CASE WHEN regexp_full_match(unit_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(cost_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cost_price AS DOUBLE) END AS cost_price,
    supplier AS supplier,
    CASE WHEN regexp_full_match(qty, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(qty AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(line_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(line_amount AS DOUBLE) END AS line_amount,
    CASE WHEN regexp_full_match(stock_on_hand, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(stock_on_hand AS DOUBLE) END AS stock_on_hand,
    CASE WHEN regexp_full_match(reorder_threshold, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(reorder_threshold AS DOUBLE) END AS reorder_threshold,
    CASE WHEN CASE WHEN regexp_full_match(transaction_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_amount AS DOUBLE) END < 0 THEN 'Refund' ELSE 'Sale' END AS transaction_type
  FROM trimmed
),
cleaned_all AS (
  SELECT src_pos, file_id, line_no,
    coalesce(
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(transaction_date, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(transaction_date, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(transaction_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(transaction_date, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(transaction_date, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(transaction_date, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S')) AS transaction_date,
    payment_method AS payment_method,
    cashier_name AS cashier_name,
    CASE WHEN regexp_full_match(transaction_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_amount AS DOUBLE) END AS transaction_amount,
    coalesce(CASE WHEN regexp_full_match(transaction_discount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_discount AS DOUBLE) END, 0.0) AS transaction_discount,
    coalesce(CASE WHEN customer_first_name = '' THEN '' ELSE list_aggregate(list_transform(regexp_extract_all(customer_first_name, '\p{L}+|\P{L}+'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), 'string_agg', '') END, 'unknown') AS customer_first_name,
    coalesce(CASE WHEN customer_last_name = '' THEN '' ELSE list_aggregate(list_transform(regexp_extract_all(customer_last_name, '\p{L}+|\P{L}+'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), 'string_agg', '') END, 'unknown') AS customer_last_name,
    lower(customer_email) AS customer_email,
    customer_phone AS customer_phone,
    customer_city AS customer_city,
    customer_province AS customer_province,
    coalesce(customer_loyalty_tier, 'Bronze') AS customer_loyalty_tier,
    coalesce(
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d/%m/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%m-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%m-%d-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d.%m.%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%Y/%m/%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{8}') THEN try_strptime(customer_since, '%Y%m%d %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %b %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d %B %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%d-%b-%Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%b %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y %H:%M') END,
      CASE WHEN regexp_matches(customer_since, '(^|[^0-9])[0-9]{4}([^0-9]|$)') THEN try_strptime(customer_since, '%B %d, %Y %H:%M:%S') END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y') END END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y %H:%M')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y %H:%M') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y %H:%M') END END,
      CASE WHEN regexp_matches(customer_since, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}( |$)') THEN CASE WHEN year(try_strptime(customer_since, '%d/%m/%y %H:%M:%S')) < 2000 THEN try_strptime(customer_since, '%d/%m/%y %H:%M:%S') + INTERVAL 100 YEAR ELSE try_strptime(customer_since, '%d/%m/%y %H:%M:%S') END END,
      try_strptime(customer_since, '%Y-%m-%dT%H:%M:%S')) AS customer_since,
    store_name AS store_name,
    store_city AS store_city,
    store_province AS store_province,
    store_region AS store_region,
    store_manager AS store_manager,
    sku AS sku,
    product_name AS product_name,
    category AS category,
    sub_category AS sub_category,
    CASE WHEN regexp_full_match(unit_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(cost_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cost_price AS DOUBLE) END AS cost_price,
    supplier AS supplier,
    CASE WHEN regexp_full_match(qty, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(qty AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(line_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(line_amount AS DOUBLE) END AS line_amount,
    CASE WHEN regexp_full_match(stock_on_hand, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(stock_on_hand AS DOUBLE) END AS stock_on_hand,
    CASE WHEN regexp_full_match(reorder_threshold, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(reorder_threshold AS DOUBLE) END AS reorder_threshold,
    CASE WHEN CASE WHEN regexp_full_match(transaction_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(transaction_amount AS DOUBLE) END < 0 THEN 'Refund' ELSE 'Sale' END AS transaction_type
  FROM (SELECT src_pos, file_id, line_no,
    regexp_replace(transaction_date, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_date,
    regexp_replace(payment_method, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS payment_method,
    regexp_replace(cashier_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cashier_name,
    regexp_replace(transaction_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_amount,
    regexp_replace(transaction_discount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS transaction_discount,
    regexp_replace(customer_first_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_first_name,
    regexp_replace(customer_last_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_last_name,
    regexp_replace(customer_email, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_email,
    regexp_replace(customer_phone, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_phone,
    regexp_replace(customer_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_city,
    regexp_replace(customer_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_province,
    regexp_replace(customer_loyalty_tier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_loyalty_tier,
    regexp_replace(customer_since, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS customer_since,
    regexp_replace(store_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_name,
    regexp_replace(store_city, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_city,
    regexp_replace(store_province, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_province,
    regexp_replace(store_region, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_region,
    regexp_replace(store_manager, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_manager,
    regexp_replace(sku, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sku,
    regexp_replace(product_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_name,
    regexp_replace(category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category,
    regexp_replace(sub_category, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sub_category,
    regexp_replace(unit_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS unit_price,
    regexp_replace(cost_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cost_price,
    regexp_replace(supplier, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS supplier,
    regexp_replace(qty, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS qty,
    regexp_replace(line_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line_amount,
    regexp_replace(stock_on_hand, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stock_on_hand,
    regexp_replace(reorder_threshold, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reorder_threshold
  FROM staged)
),
customers AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS customer_id, customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province, customer_loyalty_tier, customer_since
  FROM (SELECT customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province, customer_loyalty_tier, customer_since, min(src_pos) AS first_pos FROM cleaned GROUP BY ALL)
),
stores AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS store_id, store_name, store_city, store_province, store_region, store_manager
  FROM (SELECT store_name, store_city, store_province, store_region, store_manager, min(src_pos) AS first_pos FROM cleaned GROUP BY ALL)
),
products AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS product_id, sku, product_name, category, sub_category, unit_price, cost_price, supplier
  FROM (SELECT sku, product_name, category, sub_category, unit_price, cost_price, supplier, min(src_pos) AS first_pos FROM cleaned GROUP BY ALL)
),
transactions AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS transaction_id, transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, transaction_type
  FROM (SELECT transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, transaction_type, min(src_pos) AS first_pos FROM cleaned GROUP BY ALL)
),
sales AS (
  SELECT CAST(row_number() OVER (ORDER BY c.src_pos) AS BIGINT) AS sale_id, t.transaction_id, cu.customer_id, s.store_id, p.product_id,
         c.qty, c.line_amount, c.stock_on_hand, c.reorder_threshold
  FROM cleaned c
  LEFT JOIN transactions t ON c.transaction_date IS NOT DISTINCT FROM t.transaction_date AND c.payment_method IS NOT DISTINCT FROM t.payment_method AND c.cashier_name IS NOT DISTINCT FROM t.cashier_name AND c.transaction_amount IS NOT DISTINCT FROM t.transaction_amount AND c.transaction_discount IS NOT DISTINCT FROM t.transaction_discount AND c.transaction_type IS NOT DISTINCT FROM t.transaction_type
  LEFT JOIN customers cu ON c.customer_first_name IS NOT DISTINCT FROM cu.customer_first_name AND c.customer_last_name IS NOT DISTINCT FROM cu.customer_last_name AND c.customer_email IS NOT DISTINCT FROM cu.customer_email AND c.customer_phone IS NOT DISTINCT FROM cu.customer_phone AND c.customer_city IS NOT DISTINCT FROM cu.customer_city AND c.customer_province IS NOT DISTINCT FROM cu.customer_province AND c.customer_loyalty_tier IS NOT DISTINCT FROM cu.customer_loyalty_tier AND c.customer_since IS NOT DISTINCT FROM cu.customer_since
  LEFT JOIN stores s ON c.store_name IS NOT DISTINCT FROM s.store_name AND c.store_city IS NOT DISTINCT FROM s.store_city AND c.store_province IS NOT DISTINCT FROM s.store_province AND c.store_region IS NOT DISTINCT FROM s.store_region AND c.store_manager IS NOT DISTINCT FROM s.store_manager
  LEFT JOIN products p ON c.sku IS NOT DISTINCT FROM p.sku AND c.product_name IS NOT DISTINCT FROM p.product_name AND c.category IS NOT DISTINCT FROM p.category AND c.sub_category IS NOT DISTINCT FROM p.sub_category AND c.unit_price IS NOT DISTINCT FROM p.unit_price AND c.cost_price IS NOT DISTINCT FROM p.cost_price AND c.supplier IS NOT DISTINCT FROM p.supplier
)
