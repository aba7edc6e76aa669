WITH {clean}
SELECT customer_id, arg_min(segment, row_id) FILTER (WHERE segment IS NOT NULL) AS segment,
       arg_min(region, row_id) FILTER (WHERE region IS NOT NULL) AS region
FROM clean GROUP BY customer_id
