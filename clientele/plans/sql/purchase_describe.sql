WITH {clean}, {summary},
l AS (SELECT 'x' AS feature, CAST(x AS DOUBLE) AS v FROM summary WHERE x > 0 UNION ALL
      SELECT 't_x', CAST(t_x AS DOUBLE) FROM summary WHERE x > 0 UNION ALL
      SELECT 'T', CAST("T" AS DOUBLE) FROM summary WHERE x > 0 UNION ALL
      SELECT 'm', m FROM summary WHERE x > 0)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY feature
