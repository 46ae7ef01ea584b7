WITH sums AS (
    SELECT ticker, trade_date,
        first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS bars_open,
        last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS bars_close,
        sum(volume)::BIGINT AS bars_volume
    FROM intraday
    WHERE bar_time::TIME >= TIME '09:15' AND bar_time::TIME < TIME '15:30'
    GROUP BY ticker, trade_date
)
SELECT sums.*, open_price AS daily_open, close_price AS daily_close, volume AS daily_volume,
    CASE
        WHEN fetched_at IS NULL THEN 'no_daily_bar'
        WHEN bars_open IS NULL OR bars_close IS NULL OR bars_volume IS NULL
            OR open_price IS NULL OR close_price IS NULL OR volume IS NULL THEN 'incomplete'
        WHEN bars_open <> open_price OR bars_close <> close_price THEN 'price_differs'
        WHEN bars_volume <> volume THEN 'volume_differs'
        ELSE 'match'
    END AS verdict
FROM sums LEFT JOIN daily USING (ticker, trade_date)
