SELECT basket_lines, count(*) AS transactions
FROM (SELECT transaction_id, count(*) AS basket_lines FROM sales GROUP BY transaction_id)
GROUP BY basket_lines
