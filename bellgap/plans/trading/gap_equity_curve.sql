WITH compounded AS (
    SELECT *, product(day_factor) OVER (ORDER BY trade_date) AS equity
    FROM (
        SELECT trade_date, count(*) AS trades, avg(exit_price / entry_price) AS day_factor
        FROM gap_trades
        GROUP BY trade_date
    )
)
SELECT *, greatest(1, max(equity) OVER (ORDER BY trade_date)) AS peak_equity,
    equity / peak_equity AS share_of_peak
FROM compounded
