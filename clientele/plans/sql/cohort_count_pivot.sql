WITH {clean}, {cohort},
k AS (SELECT max(month_index) AS k FROM counts),
grid AS (SELECT DISTINCT c.cohort_month, i.i FROM counts c, k, range(0, k.k + 1) AS i(i))
SELECT g.cohort_month, list(n.customers ORDER BY g.i) AS counts
FROM grid g LEFT JOIN counts n ON n.cohort_month = g.cohort_month AND n.month_index = g.i
GROUP BY g.cohort_month
