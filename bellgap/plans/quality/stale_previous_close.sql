SELECT d.ticker, d.trade_date, prev_date, count(*)::INT AS missed_sessions, gap_percent,
    coalesce(gap_percent BETWEEN -8 AND -2, false) AS is_gap_down
FROM (
    SELECT *, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date
    FROM all_days
) d
JOIN (SELECT DISTINCT trade_date FROM daily_bars) s
    ON s.trade_date > prev_date AND s.trade_date < d.trade_date
GROUP BY d.ticker, d.trade_date, prev_date, gap_percent
