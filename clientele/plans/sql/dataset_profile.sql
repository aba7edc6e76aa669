WITH {clean}
SELECT count(*) AS lines, CAST(22 AS INTEGER) AS columns, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders, sum(sales) AS total_sales,
       list_sort(list(DISTINCT CAST(year(order_date) AS INTEGER))) AS years
FROM clean
