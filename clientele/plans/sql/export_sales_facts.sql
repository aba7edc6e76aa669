WITH {clean}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
       strftime(min(order_date), '%b') AS month_name, category, region, segment,
       sum(sales) AS total_sales, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       avg(sales) AS avg_line_sales, coalesce(sum(profit), 0) AS total_profit
FROM clean WHERE category IS NOT NULL AND region IS NOT NULL AND segment IS NOT NULL
GROUP BY 1, 2, 4, 5, 6
