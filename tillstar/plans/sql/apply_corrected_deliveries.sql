, accepted AS (
  SELECT file_id, file_name, row_number() OVER newest AS place, lead(file_id) OVER newest AS previous_file_id, count(*) OVER (PARTITION BY file_name) - 1 AS replaced
  FROM extract_files
  WHERE len(list_filter(string_split('transaction_date,payment_method,cashier_name,transaction_amount,transaction_discount,customer_first_name,customer_last_name,customer_email,customer_phone,customer_city,customer_province,customer_loyalty_tier,customer_since,store_name,store_city,store_province,store_region,store_manager,sku,product_name,category,sub_category,unit_price,cost_price,supplier,qty,line_amount,stock_on_hand,reorder_threshold', ','), lambda r: NOT list_contains(string_split(header_line, ','), r))) = 0
  WINDOW newest AS (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC)
), contents AS (
  SELECT DISTINCT file_id, hash(transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province, customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager, sku, product_name, category, sub_category, unit_price, cost_price, supplier, qty, line_amount, stock_on_hand, reorder_threshold) AS content FROM staged
)
SELECT file_name, a.file_id AS current_file_id, replaced, (SELECT count(*) FROM staged s WHERE s.file_id = a.file_id) AS n_lines,
       (SELECT count(*) FROM contents n WHERE n.file_id = a.file_id
          AND NOT EXISTS (SELECT 1 FROM contents o WHERE o.file_id = a.previous_file_id AND o.content = n.content)) AS lines_added,
       (SELECT count(*) FROM contents o WHERE o.file_id = a.previous_file_id
          AND NOT EXISTS (SELECT 1 FROM contents n WHERE n.file_id = a.file_id AND o.content = n.content)) AS lines_removed
FROM accepted a WHERE place = 1
