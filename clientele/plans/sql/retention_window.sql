WITH {clean}, {cohort}
SELECT cohort_month, strftime(cohort_month, '%b %Y') AS cohort_label, month_index,
       round_even(customers / cohort_size * 1000, 0) / 1000 * 100 AS retention_pct
FROM sized WHERE month_index <= 12
