SELECT customer_email, list_sort(list_distinct(list(customer_loyalty_tier))) AS tiers, count(*) AS n_members
FROM customers WHERE customer_email IS NOT NULL
GROUP BY customer_email HAVING count(DISTINCT customer_loyalty_tier) >= 2
