WITH trials AS (
    SELECT *, bar_close <= open_price * (1 - stop_percent / 100) AS is_stop
    FROM (SELECT *, unnest([1, 2, 3, 5, 100]) AS stop_percent FROM gap_mornings WHERE bar_close > 0)
),
exits AS (
    SELECT *, bool_or(is_hit) OVER morning AS would_hit,
        ((bar_close - open_price) / open_price) * 100 AS return_percent
    FROM trials
    WINDOW morning AS (PARTITION BY stop_percent, ticker, trade_date)
    QUALIFY bar_time = coalesce(
        min(bar_time) FILTER (is_hit OR is_stop) OVER morning, max(bar_time) OVER morning
    )
)
SELECT stop_percent, count(*) AS trades, count(*) FILTER (is_hit) AS target_exits,
    count(*) FILTER (is_stop AND NOT is_hit) AS stop_exits,
    count(*) FILTER (would_hit AND NOT is_hit) AS hits_given_up,
    avg(return_percent) AS mean_return_percent, min(return_percent) AS worst_return_percent
FROM exits
GROUP BY stop_percent
