SELECT ticker, count(*) AS sessions,
    CASE WHEN max(market) > min(market) THEN regr_slope(gap_percent, market) END AS beta,
    CASE WHEN max(market) > min(market) THEN regr_intercept(gap_percent, market) END AS alpha,
    CASE WHEN max(market) > min(market) AND max(gap_percent) > min(gap_percent)
        THEN corr(gap_percent, market) END AS correlation
FROM (
    SELECT ticker, gap_percent, avg(gap_percent) OVER (PARTITION BY trade_date) AS market
    FROM all_days
    WHERE gap_percent BETWEEN -8 AND 8
)
GROUP BY ticker
HAVING count(*) >= 30
