WITH {clean}, {rfm}, {assigned}, purchase_days AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM clean
), gaps AS (
  SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM purchase_days
)
SELECT rfm_segment, count(DISTINCT customer_id) AS customers, count(*) AS gaps, avg(gap) AS mean,
       stddev_samp(gap) AS std, min(gap) AS min, quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS p50,
       quantile_cont(gap, 0.75) AS p75, max(gap) AS max
FROM gaps JOIN segs USING (customer_id) WHERE gap IS NOT NULL GROUP BY rfm_segment
