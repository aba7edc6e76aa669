-- Active customer-months with each customer's first month and the month offset.
cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM clean
),
cc AS (
  SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm
),
counts AS (
  SELECT cohort_month,
         CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER) AS month_index,
         count(*) AS customers
  FROM cc GROUP BY 1, 2
),
sized AS (
  SELECT *, max(CASE WHEN month_index = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size FROM counts
)
