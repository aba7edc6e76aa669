-- Latest saved run, its scaler and centroids, and each clean customer's nearest centroid.
run AS (SELECT DISTINCT * FROM model_store WHERE run_id = (SELECT max(run_id) FROM model_store)),
sc AS (
  SELECT max(value) FILTER (WHERE param = 'mean_recency') AS m_r,
         max(value) FILTER (WHERE param = 'mean_log_frequency') AS m_f,
         max(value) FILTER (WHERE param = 'mean_log_monetary') AS m_m,
         max(CASE WHEN value = 0 THEN 1.0 ELSE value END) FILTER (WHERE param = 'std_recency') AS s_r,
         max(CASE WHEN value = 0 THEN 1.0 ELSE value END) FILTER (WHERE param = 'std_log_frequency') AS s_f,
         max(CASE WHEN value = 0 THEN 1.0 ELSE value END) FILTER (WHERE param = 'std_log_monetary') AS s_m
  FROM run WHERE model = 'scaler'
),
cent AS (
  SELECT cluster,
         max(value) FILTER (WHERE param = 'centroid_recency') AS c_r,
         max(value) FILTER (WHERE param = 'centroid_log_frequency') AS c_f,
         max(value) FILTER (WHERE param = 'centroid_log_monetary') AS c_m
  FROM run WHERE model = 'kmeans' GROUP BY cluster
),
z AS (
  SELECT rfm.*, (recency - m_r) / s_r AS z_recency, (ln(1 + frequency) - m_f) / s_f AS z_log_frequency,
         (ln(1 + monetary) - m_m) / s_m AS z_log_monetary
  FROM rfm, sc
),
assigned AS (
  SELECT * FROM (
    SELECT z.*, cent.cluster,
           (z_recency - c_r) * (z_recency - c_r) + (z_log_frequency - c_f) * (z_log_frequency - c_f)
             + (z_log_monetary - c_m) * (z_log_monetary - c_m) AS dist2
    FROM z, cent)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dist2, cluster) = 1
),
prof AS (
  SELECT cluster, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
         avg(monetary) AS mean_monetary
  FROM assigned GROUP BY cluster
),
ranks AS (
  SELECT cluster,
         rank() OVER (ORDER BY mean_monetary DESC) + (count(*) OVER (PARTITION BY mean_monetary) - 1) / 2.0 AS mr,
         rank() OVER (ORDER BY mean_frequency DESC) + (count(*) OVER (PARTITION BY mean_frequency) - 1) / 2.0 AS fr,
         rank() OVER (ORDER BY mean_recency) + (count(*) OVER (PARTITION BY mean_recency) - 1) / 2.0 AS rr,
         count(*) OVER () AS k
  FROM prof
),
labels AS (
  SELECT cluster, CASE WHEN mr = 1 AND rr <= 2 THEN 'Champions'
                       WHEN mr <= 2 AND fr <= 2 THEN 'Loyal Customers'
                       WHEN rr = 1 THEN 'Recent Customers'
                       WHEN rr >= k - 1 THEN 'At Risk'
                       ELSE 'Needs Attention' END AS rfm_segment
  FROM ranks
),
segs AS (SELECT assigned.*, labels.rfm_segment FROM assigned JOIN labels USING (cluster))
