WITH {clean}, {summary},
rep AS (SELECT CAST(x AS DOUBLE) AS x, m FROM summary WHERE x > 0),
c AS (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(m) > 0
                  THEN covar_pop(x, m) / (stddev_pop(x) * stddev_pop(m)) END AS corr FROM rep)
SELECT corr, coalesce(abs(corr) < 0.3, false) AS passes, 0.3 AS "limit" FROM c
