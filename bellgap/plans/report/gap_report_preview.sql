SELECT final_outcome,
    (row_number() OVER (PARTITION BY final_outcome ORDER BY trade_date, ticker))::INT AS place,
    ticker, trade_date, gap_target, bar_time, bar_close,
    count(*) OVER (PARTITION BY final_outcome) AS outcome_rows
FROM reports
WHERE origin = 'csv'
QUALIFY place <= 20
