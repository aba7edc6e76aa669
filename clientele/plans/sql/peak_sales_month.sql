WITH {clean}, m AS (
  SELECT CAST(month(order_date) AS INTEGER) AS month_num, monthname(min(order_date)) AS month_name, sum(sales) AS sales
  FROM clean GROUP BY 1)
SELECT * FROM m ORDER BY sales DESC, month_num LIMIT 1
