SELECT transaction_id, upper(substr(payment_method, 1, 3)) AS method_code,
       CAST(year(transaction_date) AS BIGINT) AS sale_year, abs(transaction_amount) AS gross_amount
FROM transactions
