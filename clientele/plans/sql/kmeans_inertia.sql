WITH {clean}, {rfm}, {assigned}
SELECT (SELECT max(run_id) FROM run) AS run_id, CAST((SELECT count(*) FROM cent) AS INTEGER) AS k, sum(dist2) AS inertia
FROM assigned
