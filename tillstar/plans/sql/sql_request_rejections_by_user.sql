, gate AS (
  SELECT user_name, submitted_at,
         sql_text IS NULL OR t = '' OR NOT starts_with(lower(t), 'select') AS rejected
  FROM (SELECT *, regexp_replace(sql_text, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
        FROM sql_requests)
)
SELECT user_name, count(*) AS requests, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE rejected) / count(*) AS rejected_share,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM gate GROUP BY user_name
