WITH {clean}, {rfm}, {assigned}
SELECT rfm_segment, count(*) AS customers FROM segs GROUP BY 1
