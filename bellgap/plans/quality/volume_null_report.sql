SELECT ticker, trade_date, volume, avg_volume_30,
    CASE
        WHEN avg_volume_30 IS NULL THEN 'null_average'
        WHEN volume IS NULL THEN 'null_volume'
        WHEN avg_volume_30 = 0 THEN 'zero_average'
    END AS problem
FROM all_days
WHERE problem IS NOT NULL
