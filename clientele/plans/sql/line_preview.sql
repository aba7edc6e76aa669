WITH {clean}
SELECT row_id, order_id, order_date, customer_id, category, sales FROM clean ORDER BY row_id LIMIT 10
