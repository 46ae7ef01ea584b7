SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
    first_fetched_at, fetched_at AS last_fetched_at
FROM daily
JOIN (
    SELECT ticker, trade_date, min(fetched_at) AS first_fetched_at FROM daily_bars GROUP BY ALL
) USING (ticker, trade_date)
