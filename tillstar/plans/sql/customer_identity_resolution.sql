SELECT * FROM (
  WITH RECURSIVE links AS (
    SELECT a.customer_id AS src, b.customer_id AS dst FROM customers a JOIN customers b ON a.customer_email = b.customer_email
    UNION SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b ON a.customer_phone = b.customer_phone
  ), reach(id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.member
  ), persons AS (
    SELECT id AS customer_id, min(member) AS person_id FROM reach GROUP BY id
  )
  SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM persons
)
