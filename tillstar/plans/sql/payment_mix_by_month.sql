SELECT sale_month, payment_method, n_transactions,
       n_transactions / sum(n_transactions) OVER (PARTITION BY sale_month) AS share
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, payment_method, count(*) AS n_transactions
      FROM transactions WHERE transaction_date IS NOT NULL GROUP BY ALL)
