SELECT ticker, trade_date, entry_price, exit_time, exit_price,
    CASE WHEN exit_price > t.gap_target THEN 'target' ELSE 'cutoff' END AS exit_reason,
    ((exit_price - entry_price) / entry_price) * 100 AS return_percent,
    min(bar_close) AS worst_close
FROM gap_trades t JOIN gap_mornings USING (ticker, trade_date)
WHERE bar_close > 0 AND bar_time <= exit_time
GROUP BY ALL
