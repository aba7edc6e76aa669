WITH {clean}, {summary}
SELECT customer_id, x, t_x, "T", m FROM summary
