WITH {clean}
SELECT row_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
       monthname(order_date) AS month_name, strftime(order_date, '%b') AS month_short,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start, dayname(order_date) AS weekday_name
FROM clean
