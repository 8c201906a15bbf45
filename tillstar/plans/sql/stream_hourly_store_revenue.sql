SELECT store_name, date_trunc('hour', transaction_date) AS hour_start, count(*) AS n_lines,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
FROM cleaned WHERE transaction_date IS NOT NULL
GROUP BY ALL
