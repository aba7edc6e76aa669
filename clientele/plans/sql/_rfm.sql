-- RFM per clean customer: whole days to the day after the last clean order, distinct orders, sales sum.
rfm AS (
  SELECT customer_id,
         (epoch_us((SELECT max(order_date) FROM clean) + INTERVAL 1 DAY) - epoch_us(max(order_date))) // 86400000000 AS recency,
         count(DISTINCT order_id) AS frequency, sum(sales) AS monetary
  FROM clean GROUP BY customer_id
)
