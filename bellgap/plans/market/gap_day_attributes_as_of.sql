SELECT d.ticker, trade_date, gap_percent, market_cap, sector, short_name,
    i.fetched_at AS attributes_at
FROM gap_days d
LEFT JOIN ticker_info i
    ON i.ticker = d.ticker AND i.fetch_error IS NULL AND i.fetched_at < trade_date + TIME '03:45'
QUALIFY row_number() OVER (PARTITION BY d.ticker, trade_date ORDER BY i.fetched_at DESC) = 1
