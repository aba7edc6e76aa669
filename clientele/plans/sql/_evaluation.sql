-- Lines with repeats kept, the latest run's metadata and the headline figures behind the checks.
lines AS (
  SELECT * FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales > 0
),
run AS (SELECT DISTINCT * FROM model_store WHERE run_id = (SELECT max(run_id) FROM model_store)),
meta AS (
  SELECT max(value) FILTER (WHERE model = 'meta' AND param = 'customers_ltv') AS customers_ltv,
         max(value) FILTER (WHERE model = 'meta' AND param = 'avg_ltv') AS avg_ltv,
         max(value) FILTER (WHERE model = 'meta' AND param = 'median_ltv') AS median_ltv,
         max(value) FILTER (WHERE model = 'meta' AND param = 'top10_ltv') AS top10_ltv,
         max(value) FILTER (WHERE model = 'meta' AND param = 'best_k') AS best_k,
         max(trained_at) AS trained_at,
         count(*) FILTER (WHERE model = 'bgnbd') > 0 AS bgnbd_exists,
         count(*) FILTER (WHERE model = 'gamma_gamma') > 0 AS has_gamma_gamma
  FROM run
),
base AS (
  SELECT sum(sales) AS revenue, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
         min(order_date) AS d0, max(order_date) AS d1
  FROM lines
),
checks AS (
  SELECT CASE WHEN avg_ltv IS NULL OR avg_ltv = 0 THEN NULL ELSE avg_ltv > 100 AND avg_ltv < 50000 END AS ltv_in_range,
         coalesce(revenue > 0, false) AS revenue_positive, customers >= 10 AS min_customers, bgnbd_exists
  FROM base, meta
)
