SELECT * FROM sample_metrics
