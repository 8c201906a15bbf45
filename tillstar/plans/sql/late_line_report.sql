SELECT CAST(date_diff('day', CAST(parsed_transaction_date AS DATE), CAST(f.arrived_at AS DATE)) AS INTEGER) AS lag_days, count(*) AS n_lines
FROM staged_dates d JOIN extract_files f USING (file_id)
WHERE parsed_transaction_date IS NOT NULL
GROUP BY 1
