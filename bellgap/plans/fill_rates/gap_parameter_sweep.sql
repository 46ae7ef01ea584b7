WITH settings AS (
    SELECT *, unnest(['10:00', '12:30', '15:30']) AS cutoff
    FROM (
        SELECT *, unnest([0, 20, 40, 60]) AS target_percent
        FROM (VALUES (-8, -2), (-4, -2), (-8, -4), (-20, -8)) bands (band_low, band_high)
    )
),
trials AS (
    SELECT band_low, band_high, target_percent, cutoff, ticker, trade_date,
        bool_or(
            b.close_price
                > pre_close_price + target_percent / 100 * (d.open_price - pre_close_price)
        ) AS was_hit
    FROM all_days d
    JOIN intraday b USING (ticker, trade_date)
    JOIN settings ON gap_percent BETWEEN band_low AND band_high AND bar_time::TIME < cutoff::TIME
    GROUP BY ALL
)
SELECT band_low, band_high, target_percent, cutoff, count(ticker) AS observed_days,
    count(*) FILTER (was_hit) AS hit_days, hit_days / nullif(observed_days, 0) AS hit_rate
FROM settings LEFT JOIN trials USING (band_low, band_high, target_percent, cutoff)
GROUP BY band_low, band_high, target_percent, cutoff
