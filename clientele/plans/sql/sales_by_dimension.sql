WITH {clean}
SELECT 'category' AS dimension, category AS value, sum(sales) AS sales FROM clean WHERE category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'segment', segment, sum(sales) FROM clean WHERE segment IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'region', region, sum(sales) FROM clean WHERE region IS NOT NULL GROUP BY 2
