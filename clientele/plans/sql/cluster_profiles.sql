WITH {clean}, {rfm}, {assigned}
SELECT CAST(cluster AS INTEGER) AS cluster, customers, mean_recency, mean_frequency, mean_monetary FROM prof
