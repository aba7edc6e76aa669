WITH {clean}, {rfm}, {assigned}
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(mr AS DOUBLE) AS mr, CAST(fr AS DOUBLE) AS fr, CAST(rr AS DOUBLE) AS rr FROM ranks
