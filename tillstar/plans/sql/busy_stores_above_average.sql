, n AS (SELECT store_id, count(*) AS n_lines FROM sales GROUP BY store_id)
SELECT * FROM n WHERE n_lines > (SELECT avg(n_lines) FROM n)
