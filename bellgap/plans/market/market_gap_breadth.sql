SELECT trade_date, count(*) AS tickers,
    count(*) FILTER (gap_percent BETWEEN -8 AND -2) AS gap_downs,
    count(*) FILTER (gap_percent BETWEEN 2 AND 8) AS gap_ups,
    count(*) FILTER (gap_percent < -8 OR gap_percent > 8) AS beyond_band,
    gap_downs / tickers AS down_share,
    median(gap_percent) AS median_gap_percent
FROM all_days
WHERE gap_percent IS NOT NULL
GROUP BY trade_date
