WITH {clean}, {rfm}, {assigned},
attrs AS (SELECT customer_id, arg_min(region, row_id) FILTER (WHERE region IS NOT NULL) AS region FROM clean GROUP BY 1)
SELECT rfm_segment, region, count(*) AS customers, sum(monetary) AS monetary
FROM segs JOIN attrs USING (customer_id) GROUP BY 1, 2
