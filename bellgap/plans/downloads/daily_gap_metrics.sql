SELECT * FROM recent_metrics
