SELECT customer_id FROM customers c WHERE NOT EXISTS (
  SELECT 1 FROM sales s JOIN transactions t USING (transaction_id)
  WHERE s.customer_id = c.customer_id AND t.transaction_type = 'Refund')
