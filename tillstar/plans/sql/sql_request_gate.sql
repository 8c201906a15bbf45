SELECT request_id, reason IS NULL AS accepted, reason FROM (
  SELECT request_id,
         CASE WHEN sql_text IS NULL OR t = '' THEN 'empty' WHEN NOT starts_with(lower(t), 'select') THEN 'not_select' END AS reason
  FROM (SELECT request_id, sql_text,
               regexp_replace(sql_text, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
        FROM sql_requests))
