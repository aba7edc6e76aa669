WITH {clean},
c AS (SELECT category AS v, sum(sales) AS s FROM clean WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT region AS v, sum(sales) AS s FROM clean WHERE region IS NOT NULL GROUP BY 1)
SELECT (SELECT v FROM c ORDER BY s DESC, v LIMIT 1) AS top_category,
       (SELECT v FROM r ORDER BY s DESC, v LIMIT 1) AS top_region
