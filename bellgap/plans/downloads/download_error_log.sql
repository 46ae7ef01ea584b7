SELECT ticker, 'no_daily_bars' AS problem, NULL::VARCHAR AS detail
FROM listed
WHERE ticker NOT IN (SELECT ticker FROM recent_metrics)
UNION ALL
SELECT ticker, 'no_intraday_bars', NULL
FROM listed
WHERE ticker NOT IN (SELECT ticker FROM intraday WHERE trade_date = DATE '2024-12-27')
UNION ALL
SELECT ticker, 'no_lookup', NULL
FROM listed
WHERE ticker NOT IN (SELECT ticker FROM ticker_info)
UNION ALL
SELECT ticker, 'lookup_failed', fetch_error
FROM listed JOIN last_lookups USING (ticker)
WHERE fetch_error IS NOT NULL
UNION ALL
SELECT ticker, 'not_listed', NULL
FROM (
    SELECT ticker FROM daily_bars
    UNION SELECT ticker FROM intraday_bars
    UNION SELECT ticker FROM ticker_info
)
WHERE ticker NOT IN (SELECT ticker FROM listed)
