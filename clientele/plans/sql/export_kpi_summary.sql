WITH {clean}, o AS (SELECT order_id, sum(sales) AS s FROM clean WHERE order_id IS NOT NULL GROUP BY 1)
SELECT 'Total Revenue' AS metric, round(sum(sales), 2) AS value FROM clean
UNION ALL SELECT 'Unique Customers', CAST(count(DISTINCT customer_id) AS DOUBLE) FROM clean
UNION ALL SELECT 'Total Orders', CAST(count(DISTINCT order_id) AS DOUBLE) FROM clean
UNION ALL SELECT 'Avg Order Value', round(avg(s), 2) FROM o
