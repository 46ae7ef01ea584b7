SELECT ticker, trade_date, volume, avg_volume_30,
    volume / nullif(avg_volume_30, 0) AS relative_volume
FROM all_days
