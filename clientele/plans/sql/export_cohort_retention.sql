WITH {clean}, {cohort}
SELECT cohort_month, month_index, round_even(customers / cohort_size * 10000, 0) / 10000 * 100 AS retention_pct
FROM sized
