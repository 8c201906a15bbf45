SELECT sale_id, line_amount FROM sales ORDER BY line_amount DESC NULLS LAST, sale_id LIMIT 10 OFFSET 10
