SELECT ticker, trade_date, gap_percent, gap_target, pre_close_price, open_price, close_price,
    avg_volume_30
FROM gap_days
