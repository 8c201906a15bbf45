, links AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM customers a JOIN customers b ON a.customer_email = b.customer_email
  UNION SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b ON a.customer_phone = b.customer_phone
), persons AS (
  SELECT * FROM (
    WITH RECURSIVE reach(id, member) AS (
      SELECT customer_id, customer_id FROM customers UNION SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.member
    ) SELECT id AS customer_id, min(member) AS person_id FROM reach GROUP BY id)
), given AS (
  -- Sales are numbered in the order of the first positions of the distinct lines.
  SELECT row_number() OVER (ORDER BY first_src_pos) AS sale_id, customer_loyalty_tier IS NOT NULL AS tier_given FROM kept
), known AS (
  SELECT * FROM sales JOIN given USING (sale_id) JOIN customers USING (customer_id) JOIN persons USING (customer_id) JOIN transactions USING (transaction_id)
)
SELECT person_id, count(DISTINCT customer_id) AS n_members,
       coalesce((list(customer_first_name ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_first_name) != '' AND customer_first_name != 'unknown'))[1], 'unknown') AS customer_first_name,
       coalesce((list(customer_last_name ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_last_name) != '' AND customer_last_name != 'unknown'))[1], 'unknown') AS customer_last_name,
       (list(customer_email ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_email) != ''))[1] AS customer_email,
       (list(customer_phone ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_phone) != ''))[1] AS customer_phone,
       (list(customer_city ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_city) != ''))[1] AS customer_city,
       (list(customer_province ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_province) != ''))[1] AS customer_province,
       coalesce((list(customer_loyalty_tier ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (trim(customer_loyalty_tier) != '' AND tier_given))[1], 'Bronze') AS customer_loyalty_tier,
       (list(customer_since ORDER BY transaction_date DESC NULLS LAST, sale_id DESC) FILTER (customer_since IS NOT NULL))[1] AS customer_since
FROM known GROUP BY person_id
