WITH openings AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY traded_at, trade_id) = 1
)
SELECT o.ticker, o.trade_date, trade_time AS open_time, price AS open_price,
    close_price AS pre_close_price,
    ((price - close_price) / nullif(close_price, 0)) * 100 AS gap_percent,
    close_price + 0.2 * (price - close_price) AS gap_target
FROM openings o ASOF JOIN daily d ON d.ticker = o.ticker AND o.trade_date > d.trade_date
WHERE gap_percent BETWEEN -8 AND -2
