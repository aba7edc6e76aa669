WITH {clean}, {cohort}
SELECT month_index, avg(round_even(customers / cohort_size * 1000, 0) / 1000 * 100) AS avg_pct, count(*) AS cohorts
FROM sized GROUP BY 1 ORDER BY 1
