SELECT ticker, trade_date, gap_target, b.fetched_at AS alerted_at, bar_time,
    b.close_price AS bar_close
FROM gap_days JOIN intraday_fetches b USING (ticker, trade_date)
WHERE bar_time::TIME < TIME '12:30' AND b.close_price > gap_target
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY b.fetched_at, bar_time) = 1
