WITH first_view AS (
    SELECT ticker, trade_date, open_price,
        lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev
    FROM (
        SELECT * FROM daily_fetches
        QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY ticker, trade_date)
    )
),
both_views AS (
    SELECT ticker, trade_date,
        ((f.open_price - prev) / nullif(prev, 0)) * 100 AS first_gap_percent,
        gap_percent AS last_gap_percent,
        coalesce(first_gap_percent BETWEEN -8 AND -2, false) AS was_signal,
        coalesce(last_gap_percent BETWEEN -8 AND -2, false) AS is_signal
    FROM first_view f JOIN all_days USING (ticker, trade_date)
)
SELECT ticker, trade_date, first_gap_percent, last_gap_percent,
    CASE
        WHEN is_signal AND NOT was_signal THEN 'appeared'
        WHEN was_signal AND NOT is_signal THEN 'vanished'
        WHEN is_signal AND abs(last_gap_percent - first_gap_percent) > 0.000001 THEN 'moved'
    END AS change_kind
FROM both_views
WHERE change_kind IS NOT NULL
