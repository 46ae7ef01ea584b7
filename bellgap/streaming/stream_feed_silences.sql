SELECT ticker, lag(trade_time) OVER day_tape AS silent_from, trade_time AS silent_until,
    lag(price) OVER day_tape AS price_before, price AS price_after
FROM trades
WINDOW day_tape AS (PARTITION BY ticker, trade_date ORDER BY traded_at, trade_id)
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
