SELECT src_pos, transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount,
       customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province,
       customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager,
       sku, product_name, category, sub_category, unit_price, cost_price, supplier, qty, line_amount,
       stock_on_hand, reorder_threshold
FROM staged
