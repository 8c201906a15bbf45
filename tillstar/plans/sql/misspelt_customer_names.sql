, links AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM customers a JOIN customers b ON a.customer_email = b.customer_email
  UNION SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b ON a.customer_phone = b.customer_phone
), persons AS (
  SELECT * FROM (
    WITH RECURSIVE reach(id, member) AS (
      SELECT customer_id, customer_id FROM customers UNION SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.member
    ) SELECT id AS customer_id, min(member) AS person_id FROM reach GROUP BY id)
), named AS (
  SELECT lower(customer_first_name || ' ' || customer_last_name) AS name, list(DISTINCT person_id) AS persons
  FROM customers JOIN persons USING (customer_id)
  WHERE trim(customer_first_name) != '' AND trim(customer_last_name) != '' AND customer_first_name != 'unknown' AND customer_last_name != 'unknown'
  GROUP BY 1
)
SELECT a.name AS name_a, b.name AS name_b, len(a.persons) AS persons_a, len(b.persons) AS persons_b, list_has_any(a.persons, b.persons) AS same_person
FROM named a JOIN named b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
