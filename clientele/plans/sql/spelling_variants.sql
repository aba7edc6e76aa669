WITH {clean}, spelt AS (
  SELECT 'customer_id' AS column_name, customer_id AS spelling, sales FROM clean
  UNION ALL SELECT 'segment', segment, sales FROM clean
  UNION ALL SELECT 'region', region, sales FROM clean
  UNION ALL SELECT 'category', category, sales FROM clean
), per AS (
  SELECT column_name, spelling, lower(trim(spelling, ' ')) AS value, count(*) AS lines, sum(sales) AS sales
  FROM spelt WHERE spelling IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, spelling, value, lines, sales FROM per
QUALIFY count(*) OVER (PARTITION BY column_name, value) > 1
