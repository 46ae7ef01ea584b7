WITH grid AS (
    SELECT ticker, trade_date,
        unnest(range(trade_date + TIME '09:15', trade_date + TIME '15:30', INTERVAL 5 MINUTE))
            AS bar_time
    FROM (SELECT DISTINCT ticker, trade_date FROM intraday)
)
SELECT ticker, bar_time,
    last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker, trade_date ORDER BY bar_time)
        AS close_price,
    CASE WHEN fetched_at IS NULL THEN 0 ELSE volume END AS volume,
    fetched_at IS NULL AS is_filled
FROM grid LEFT JOIN intraday USING (ticker, trade_date, bar_time)
QUALIFY count(fetched_at) OVER (PARTITION BY ticker, trade_date) > 0
