WITH {clean}, y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, sum(sales) AS sales FROM clean GROUP BY 1),
l AS (SELECT year, sales, lag(year) OVER (ORDER BY year) AS prev_year, lag(sales) OVER (ORDER BY year) AS prev_sales FROM y)
SELECT prev_year, year, sales, prev_sales, (sales - prev_sales) / prev_sales * 100 AS growth_pct
FROM l WHERE prev_year IS NOT NULL ORDER BY year
