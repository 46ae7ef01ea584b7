SELECT trade_date,
    (row_number() OVER (PARTITION BY trade_date ORDER BY gap_percent, ticker))::INT AS place,
    ticker, gap_percent, gap_target, open_price,
    count(*) OVER (PARTITION BY trade_date) AS candidates
FROM gap_days
QUALIFY place <= 10
