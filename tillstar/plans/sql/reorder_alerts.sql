SELECT sale_id, CASE WHEN stock_on_hand = 0 THEN 'out' ELSE 'low' END AS stock_state
FROM sales WHERE stock_on_hand BETWEEN 0 AND reorder_threshold AND qty IS NOT NULL
