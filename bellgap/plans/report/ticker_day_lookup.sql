SELECT ticker, bar_time, b.open_price AS bar_open, b.close_price AS bar_close,
    b.volume AS bar_volume, bar_time::TIME < TIME '12:30' AS before_cutoff, gap_percent, gap_target
FROM intraday b LEFT JOIN all_days USING (ticker, trade_date)
WHERE ticker = 'ZORVEXAQ.NS' AND trade_date = DATE '2024-11-14'
