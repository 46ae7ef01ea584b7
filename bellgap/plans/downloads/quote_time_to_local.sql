SELECT ticker, fetched_at, quote_time_utc,
    CASE WHEN is_real THEN strftime(quoted + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') END
        AS quote_time_local,
    CASE
        WHEN is_real THEN 'ok'
        WHEN coalesce(quote_time_utc, '') = '' THEN 'missing'
        ELSE 'invalid'
    END AS parse_status
FROM (
    SELECT DISTINCT ticker, fetched_at, quote_time_utc,
        try_strptime(quote_time_utc, '%Y-%m-%d %H:%M:%S') AS quoted,
        year(quoted) > 0 AND strftime(quoted, '%Y-%m-%d %H:%M:%S') = quote_time_utc AS is_real
    FROM ticker_info
)
