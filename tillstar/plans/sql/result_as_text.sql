SELECT CAST(transaction_id AS VARCHAR) AS transaction_id,
       CAST(transaction_date AS VARCHAR) AS transaction_date,
       payment_method, cashier_name,
       CASE WHEN transaction_amount = 0 OR (abs(transaction_amount) >= 0.001 AND abs(transaction_amount) < 10000000)
            THEN CAST(transaction_amount AS VARCHAR)
            ELSE CAST(transaction_amount / pow(10, floor(log10(abs(transaction_amount)))) AS VARCHAR)
                 || 'E' || CAST(CAST(floor(log10(abs(transaction_amount))) AS BIGINT) AS VARCHAR) END AS transaction_amount,
       CASE WHEN transaction_discount = 0 OR (abs(transaction_discount) >= 0.001 AND abs(transaction_discount) < 10000000)
            THEN CAST(transaction_discount AS VARCHAR)
            ELSE CAST(transaction_discount / pow(10, floor(log10(abs(transaction_discount)))) AS VARCHAR)
                 || 'E' || CAST(CAST(floor(log10(abs(transaction_discount))) AS BIGINT) AS VARCHAR) END AS transaction_discount,
       transaction_type
FROM transactions
