WITH {clean}
SELECT CAST(year(order_date) AS INTEGER) AS year,
  sum(sales) FILTER (WHERE month(order_date) = 1) AS jan, sum(sales) FILTER (WHERE month(order_date) = 2) AS feb,
  sum(sales) FILTER (WHERE month(order_date) = 3) AS mar, sum(sales) FILTER (WHERE month(order_date) = 4) AS apr,
  sum(sales) FILTER (WHERE month(order_date) = 5) AS may, sum(sales) FILTER (WHERE month(order_date) = 6) AS jun,
  sum(sales) FILTER (WHERE month(order_date) = 7) AS jul, sum(sales) FILTER (WHERE month(order_date) = 8) AS aug,
  sum(sales) FILTER (WHERE month(order_date) = 9) AS sep, sum(sales) FILTER (WHERE month(order_date) = 10) AS oct,
  sum(sales) FILTER (WHERE month(order_date) = 11) AS nov, sum(sales) FILTER (WHERE month(order_date) = 12) AS dec
FROM clean GROUP BY 1 ORDER BY 1
