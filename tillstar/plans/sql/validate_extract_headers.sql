SELECT file_id, file_name,
       list_sort(list_filter(['transaction_date', 'payment_method', 'cashier_name', 'transaction_amount', 'transaction_discount', 'customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'customer_city', 'customer_province', 'customer_loyalty_tier', 'customer_since', 'store_name', 'store_city', 'store_province', 'store_region', 'store_manager', 'sku', 'product_name', 'category', 'sub_category', 'unit_price', 'cost_price', 'supplier', 'qty', 'line_amount', 'stock_on_hand', 'reorder_threshold'], lambda r: NOT list_contains(string_split(header_line, ','), r))) AS missing_columns,
       list_sort(list_distinct(list_filter(string_split(header_line, ','), lambda h: NOT list_contains(['transaction_date', 'payment_method', 'cashier_name', 'transaction_amount', 'transaction_discount', 'customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'customer_city', 'customer_province', 'customer_loyalty_tier', 'customer_since', 'store_name', 'store_city', 'store_province', 'store_region', 'store_manager', 'sku', 'product_name', 'category', 'sub_category', 'unit_price', 'cost_price', 'supplier', 'qty', 'line_amount', 'stock_on_hand', 'reorder_threshold'], h)))) AS extra_columns,
       len(list_filter(['transaction_date', 'payment_method', 'cashier_name', 'transaction_amount', 'transaction_discount', 'customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'customer_city', 'customer_province', 'customer_loyalty_tier', 'customer_since', 'store_name', 'store_city', 'store_province', 'store_region', 'store_manager', 'sku', 'product_name', 'category', 'sub_category', 'unit_price', 'cost_price', 'supplier', 'qty', 'line_amount', 'stock_on_hand', 'reorder_threshold'], lambda r: NOT list_contains(string_split(header_line, ','), r))) = 0 AS accepted
FROM extract_files
