WITH weeks AS (
    SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start,
        first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS open_price,
        last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS close_price,
        sum(volume)::BIGINT AS volume, count(*) AS sessions
    FROM daily
    GROUP BY ticker, week_start
)
SELECT *,
    ((open_price - pre_close_price) / nullif(pre_close_price, 0)) * 100 AS gap_percent,
    pre_close_price + 0.2 * (open_price - pre_close_price) AS gap_target
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY week_start) AS pre_close_price
    FROM weeks
)
