WITH {clean}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num, sum(sales) AS sales
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
