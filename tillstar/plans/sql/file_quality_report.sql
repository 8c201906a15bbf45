, per_line AS (
  SELECT s.file_id, CASE WHEN k.first_src_pos IS NULL THEN 1 ELSE 0 END AS repeat_line,
         CASE WHEN d.raw_transaction_date IS NOT NULL AND d.parsed_transaction_date IS NULL THEN 1 ELSE 0 END AS bad_date,
         CASE WHEN s.transaction_amount IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.transaction_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.transaction_discount IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.transaction_discount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.unit_price IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.unit_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.cost_price IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.cost_price, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.qty IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.qty, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.line_amount IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.line_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.stock_on_hand IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.stock_on_hand, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END + CASE WHEN s.reorder_threshold IS NOT NULL AND NOT regexp_full_match(regexp_replace(s.reorder_threshold, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 ELSE 0 END AS bad_numbers
  FROM staged s LEFT JOIN kept k ON k.first_src_pos = s.src_pos JOIN staged_dates d ON d.src_pos = s.src_pos
)
SELECT f.file_id, f.file_name, count(p.file_id) AS n_lines, coalesce(sum(p.repeat_line), 0) AS repeat_lines,
       coalesce(sum(p.bad_date), 0) AS unparsed_dates, coalesce(sum(p.bad_numbers), 0) AS unparsed_numbers
FROM extract_files f LEFT JOIN per_line p ON p.file_id = f.file_id
GROUP BY f.file_id, f.file_name
