SELECT * FROM customers WHERE customer_id BETWEEN 1 AND 10 ORDER BY customer_id
