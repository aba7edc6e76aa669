WITH {clean}
SELECT CAST(year(order_date) AS INTEGER) AS year, sum(sales) AS sales FROM clean GROUP BY 1 ORDER BY 1
