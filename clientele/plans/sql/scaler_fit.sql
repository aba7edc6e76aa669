WITH {clean}, {rfm},
l AS (SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS v FROM rfm UNION ALL
      SELECT 'log_frequency', ln(1 + frequency) FROM rfm UNION ALL
      SELECT 'log_monetary', ln(1 + monetary) FROM rfm)
SELECT feature, avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std
FROM l GROUP BY feature
