WITH mornings AS (
    SELECT ticker, trade_date, count(*) AS bars,
        bool_and(wins) AS all_win, bool_or(wins) AS any_win,
        count(*) FILTER (bar_close > gap_target) AS above,
        count(*) FILTER (bar_close < gap_target) AS below
    FROM gap_mornings
    GROUP BY ALL
)
SELECT ticker, trade_date, gap_target, coalesce(bars, 0) AS morning_bars,
    CASE
        WHEN has_bars IS NULL THEN 'no_bars'
        WHEN bars IS NULL THEN 'no_morning_bars'
        WHEN all_win THEN 'all_win'
        WHEN any_win AND above = 0 THEN 'rounded_win'
        WHEN NOT any_win AND below = 0 THEN 'no_close_below'
    END AS reason
FROM gap_days
LEFT JOIN (SELECT DISTINCT ticker, trade_date, true AS has_bars FROM intraday)
    USING (ticker, trade_date)
LEFT JOIN mornings USING (ticker, trade_date)
WHERE reason IS NOT NULL
