SELECT *, volume_so_far / nullif(normal_volume, 0) AS relative_volume
FROM (
    SELECT b.ticker, b.bar_time,
        coalesce(sum(b.volume) OVER (PARTITION BY b.ticker, b.trade_date ORDER BY b.bar_time), 0)
            ::BIGINT AS volume_so_far,
        d.avg_volume_30 AS normal_volume
    FROM intraday b ASOF LEFT JOIN all_days d ON b.ticker = d.ticker AND b.trade_date > d.trade_date
)
