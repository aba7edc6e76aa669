WITH {clean}, {rfm}, {assigned}
SELECT customer_id, CAST(cluster AS INTEGER) AS cluster, dist2 FROM assigned
