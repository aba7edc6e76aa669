WITH {clean}, {rfm}, {assigned}
SELECT CAST(cluster AS INTEGER) AS cluster, rfm_segment FROM labels
