WITH {clean}
SELECT CAST(month(order_date) AS INTEGER) AS month_num, monthname(min(order_date)) AS month_name, sum(sales) AS sales
FROM clean GROUP BY 1 ORDER BY 1
