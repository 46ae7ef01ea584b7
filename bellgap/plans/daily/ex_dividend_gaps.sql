SELECT ticker, trade_date, gap_percent, count(*) AS dividends,
    sum(cash_per_share) AS dividend_per_share,
    ((open_price + dividend_per_share - pre_close_price) / pre_close_price) * 100
        AS net_gap_percent,
    net_gap_percent > -2 AS dividend_only
FROM gap_days JOIN confirmed_actions USING (ticker, trade_date)
WHERE action_type = 'dividend' AND isfinite(cash_per_share) AND cash_per_share > 0
GROUP BY ticker, trade_date, gap_percent, open_price, pre_close_price
