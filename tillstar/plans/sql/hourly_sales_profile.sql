SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, CAST(hour(transaction_date) AS INTEGER) AS hour,
       count(*) AS n_transactions,
       coalesce(CAST(sum(abs(CAST(transaction_amount AS DECIMAL(18, 2)))) AS DOUBLE), 0.0) AS gross_amount
FROM transactions
WHERE transaction_date IS NOT NULL AND CAST(transaction_date AS TIME) <> TIME '00:00:00'
GROUP BY ALL
