SELECT customer_loyalty_tier, count(DISTINCT customer_id) AS buyers,
       count(*) FILTER (WHERE line_amount < 0) AS returned_lines
FROM sales JOIN customers USING (customer_id) GROUP BY customer_loyalty_tier HAVING count(*) > 1
