WITH days AS (
    SELECT ticker, trade_date,
        first(price ORDER BY traded_at, trade_id) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY traded_at, trade_id) AS close_price,
        sum(quantity)::BIGINT AS volume
    FROM trades
    GROUP BY ticker, trade_date
)
SELECT *,
    ((open_price - pre_close_price) / pre_close_price) * 100 AS gap_percent,
    pre_close_price + 0.2 * (open_price - pre_close_price) AS gap_target
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS pre_close_price
    FROM days
)
