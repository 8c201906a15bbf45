SELECT src_pos, CASE WHEN transaction_date IS NULL THEN 'no_date' WHEN qty IS NULL THEN 'no_qty' ELSE 'no_amount' END AS reason
FROM cleaned WHERE transaction_date IS NULL OR qty IS NULL OR line_amount IS NULL
