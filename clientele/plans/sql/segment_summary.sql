WITH {clean}, {rfm}, {assigned}
SELECT rfm_segment, count(*) AS customers, avg(monetary) AS mean_monetary, avg(frequency) AS mean_frequency,
       avg(recency) AS mean_recency
FROM segs GROUP BY 1
