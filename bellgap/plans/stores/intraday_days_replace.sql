SELECT * FROM intraday_fetches
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, trade_date)
