WITH {feed}
SELECT batch_id, line_no, row_id, order_id, customer_id, order_date, ship_date, sales, quantity, discount, profit,
       reason IS NULL AS valid
FROM typed
