WITH {clean}, {rfm}
SELECT customer_id, recency, frequency, monetary FROM rfm
