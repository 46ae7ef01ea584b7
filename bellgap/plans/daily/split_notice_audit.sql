SELECT ticker, trade_date, split_ratio AS price_ratio, notice_ratio,
    CASE
        WHEN notice_ratio IS NULL THEN 'no_notice'
        WHEN split_ratio IS NULL THEN 'not_in_prices'
        WHEN abs(split_ratio / notice_ratio - 1) <= 1e-9 THEN 'agree'
        ELSE 'ratio_differs'
    END AS verdict
FROM price_splits FULL JOIN notice_splits USING (ticker, trade_date)
