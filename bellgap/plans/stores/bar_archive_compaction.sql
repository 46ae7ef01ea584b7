SELECT ticker, bar_time, trade_date, open_price, high_price, low_price, close_price, volume, origin
FROM (
    SELECT *, 'download' AS origin FROM intraday
    UNION ALL BY NAME
    SELECT *, 'csv' AS origin FROM saved_bars
)
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY origin = 'csv') = 1
