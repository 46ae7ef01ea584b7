SELECT gap_bucket,
    CASE
        WHEN volume IS NULL OR avg_volume_30 IS NULL OR avg_volume_30 = 0 THEN 'unknown'
        WHEN volume / avg_volume_30 < 1 THEN 'low'
        WHEN volume / avg_volume_30 < 2 THEN 'raised'
        ELSE 'high'
    END AS volume_class,
    count(*) AS observed_days, count(*) FILTER (was_hit) AS hit_days,
    hit_days / observed_days AS hit_rate
FROM scored_days
WHERE observed
GROUP BY gap_bucket, volume_class
