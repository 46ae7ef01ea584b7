SELECT ticker,
    count(*) FILTER (stage = 1) AS daily_rows,
    count(*) FILTER (stage = 2) AS daily_bar_count,
    count(*) FILTER (stage = 3) AS intraday_rows,
    count(*) FILTER (stage = 4) AS intraday_bar_count,
    count(*) FILTER (stage = 5) AS gap_days,
    count(*) FILTER (stage = 6) AS observed_days,
    count(*) FILTER (stage = 7) AS morning_bars
FROM (
    SELECT ticker, 1 AS stage FROM daily_bars
    UNION ALL SELECT ticker, 2 FROM daily
    UNION ALL SELECT ticker, 3 FROM intraday_bars
    UNION ALL SELECT ticker, 4 FROM intraday
    UNION ALL SELECT ticker, 5 FROM gap_days
    UNION ALL SELECT ticker, 6 FROM scored_days WHERE observed
    UNION ALL SELECT ticker, 7 FROM gap_mornings
)
GROUP BY ticker
