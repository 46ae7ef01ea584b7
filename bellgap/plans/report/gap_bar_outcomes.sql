SELECT ticker, bar_time, trade_date, gap_percent, gap_target, bar_close,
    CASE WHEN wins THEN 'win' ELSE 'lose' END AS outcome
FROM gap_mornings
