SELECT customer_id FROM (SELECT customer_id FROM sales WHERE store_id = 1
                         UNION SELECT customer_id FROM sales WHERE store_id = 2) u
INTERSECT SELECT customer_id FROM sales WHERE line_amount < 0
EXCEPT SELECT customer_id FROM sales WHERE store_id = 3 AND qty > 45
