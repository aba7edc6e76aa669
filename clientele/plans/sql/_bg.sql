-- BG/NBD and Gamma-Gamma parameters of the latest saved run (null when absent).
bgp AS (
  SELECT max(value) FILTER (WHERE model = 'bgnbd' AND param = 'r') AS r,
         max(value) FILTER (WHERE model = 'bgnbd' AND param = 'alpha') AS alpha,
         max(value) FILTER (WHERE model = 'bgnbd' AND param = 'a') AS a,
         max(value) FILTER (WHERE model = 'bgnbd' AND param = 'b') AS b,
         max(value) FILTER (WHERE model = 'gamma_gamma' AND param = 'p') AS p,
         max(value) FILTER (WHERE model = 'gamma_gamma' AND param = 'q') AS q,
         max(value) FILTER (WHERE model = 'gamma_gamma' AND param = 'v') AS v
  FROM model_store WHERE run_id = (SELECT max(run_id) FROM model_store)
)
