SELECT trade_id, ticker, trade_time, price, prev_price,
    ((price - prev_price) / prev_price) * 100 AS gap_percent, prev_date < trade_date AS overnight
FROM (
    SELECT *, lag(price) OVER tape AS prev_price, lag(trade_date) OVER tape AS prev_date
    FROM trades
    WINDOW tape AS (PARTITION BY ticker ORDER BY traded_at, trade_id)
)
WHERE gap_percent <= -2 OR gap_percent >= 2
