, emails AS (
  SELECT DISTINCT c.file_id, c.customer_email, f.arrived_at
  FROM cleaned_all c JOIN extract_files f USING (file_id) WHERE c.customer_email IS NOT NULL
), firsts AS (
  SELECT customer_email, arg_min(file_id, (arrived_at, file_id)) AS first_file FROM emails GROUP BY 1
), files AS (
  SELECT DISTINCT p.file_id, f.arrived_at FROM pos_extract p LEFT JOIN extract_files f USING (file_id)
), per AS (
  SELECT files.file_id, files.arrived_at, count(firsts.customer_email) AS new_emails
  FROM files LEFT JOIN firsts ON firsts.first_file = files.file_id GROUP BY 1, 2
)
SELECT file_id, new_emails, CAST(sum(new_emails) OVER (ORDER BY arrived_at, file_id) AS BIGINT) AS seen_emails FROM per
