-- Purchase summary per clean customer: repeat days x, t_x, T and mean repeat-day spend m.
days AS (SELECT customer_id, CAST(order_date AS DATE) AS day, sum(sales) AS day_sales FROM clean GROUP BY 1, 2),
firsts AS (SELECT *, min(day) OVER (PARTITION BY customer_id) AS first_day FROM days),
summary AS (
  SELECT customer_id, count(*) - 1 AS x, date_diff('day', min(day), max(day)) AS t_x,
         date_diff('day', min(day), (SELECT max(day) FROM days)) AS "T",
         CASE WHEN count(*) > 1 THEN sum(day_sales) FILTER (WHERE day > first_day) / (count(*) - 1) ELSE 0.0 END AS m
  FROM firsts GROUP BY customer_id
)
