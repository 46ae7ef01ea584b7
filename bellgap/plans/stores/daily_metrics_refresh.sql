WITH early AS (
    SELECT * FROM daily_fetches
    WHERE fetched_at < TIMESTAMP '2024-12-01'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, trade_date)
),
first_run AS (
    SELECT *,
        lag(close_price) OVER early_history AS prev,
        avg(volume) OVER (early_history ROWS 29 PRECEDING) AS avg_volume_30
    FROM early JOIN listed USING (ticker)
    WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 3 MONTH FROM early)
    WINDOW early_history AS (PARTITION BY ticker ORDER BY trade_date)
),
second_run AS (
    SELECT * FROM recent_metrics
    WHERE ticker IN (SELECT ticker FROM daily_bars WHERE fetched_at >= TIMESTAMP '2024-12-01')
)
SELECT *, 2 AS run_no FROM second_run
UNION ALL
SELECT ticker, trade_date, ((open_price - prev) / nullif(prev, 0)) * 100,
    prev + 0.2 * (open_price - prev), prev, open_price, close_price, avg_volume_30, 1
FROM first_run
WHERE ticker NOT IN (SELECT ticker FROM second_run)
