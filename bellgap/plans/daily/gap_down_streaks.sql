SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS sessions,
    min(gap_percent) AS deepest_gap_percent,
    first(pre_close_price ORDER BY trade_date) AS close_before,
    last(close_price ORDER BY trade_date) AS last_close
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS streak
    FROM gap_days
)
GROUP BY ticker, streak
HAVING count(*) >= 2
