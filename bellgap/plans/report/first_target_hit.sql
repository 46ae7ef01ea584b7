SELECT ticker, trade_date, gap_percent, gap_target, pre_close_price, open_price,
    bar_time, bar_open, bar_close, bar_volume
FROM gap_mornings
WHERE wins
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_time) = 1
