, arrivals AS (
  SELECT min(src_pos) AS src_pos, min(arrived_at) AS known
  FROM staged JOIN extract_files USING (file_id)
  GROUP BY transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province, customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager, sku, product_name, category, sub_category, unit_price, cost_price, supplier, qty, line_amount, stock_on_hand, reorder_threshold
), known_lines AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, CAST(date_trunc('month', known) AS DATE) AS known_month, line_amount
  FROM arrivals JOIN cleaned_all USING (src_pos) WHERE transaction_date IS NOT NULL
), months AS (SELECT DISTINCT sale_month, known_month FROM known_lines)
SELECT m.sale_month, m.known_month, count(*) FILTER (l.known_month = m.known_month) AS new_lines, count(*) AS n_lines,
       coalesce(round(sum(l.line_amount), 2), 0.0) AS net_revenue
FROM months m JOIN known_lines l ON l.sale_month = m.sale_month AND l.known_month <= m.known_month
GROUP BY m.sale_month, m.known_month
