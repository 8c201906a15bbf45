SELECT t AS sql_text, count(*) AS times, count(DISTINCT user_name) AS users, starts_with(lower(t), 'select') AS accepted
FROM (SELECT user_name, regexp_replace(sql_text, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
      FROM sql_requests WHERE sql_text IS NOT NULL)
WHERE t <> ''
GROUP BY t HAVING count(*) >= 2
