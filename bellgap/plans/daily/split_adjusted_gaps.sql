WITH splits AS (
    SELECT ticker, trade_date, coalesce(notice_ratio, split_ratio) AS split_ratio
    FROM price_splits FULL JOIN notice_splits USING (ticker, trade_date)
),
adjusted AS (
    SELECT ticker, trade_date, split_ratio, adjustment,
        open_price / adjustment AS open_price, high_price / adjustment AS high_price,
        low_price / adjustment AS low_price, close_price / adjustment AS close_price,
        volume * adjustment AS volume,
        lag(close_price / adjustment) OVER (PARTITION BY ticker ORDER BY trade_date)
            AS pre_close_price
    FROM (
        SELECT *, (
            SELECT coalesce(product(split_ratio), 1) FROM splits s
            WHERE s.ticker = d.ticker AND s.trade_date > d.trade_date
        ) AS adjustment
        FROM daily d
    )
    LEFT JOIN splits USING (ticker, trade_date)
)
SELECT *,
    ((open_price - pre_close_price) / nullif(pre_close_price, 0)) * 100 AS gap_percent,
    pre_close_price + 0.2 * (open_price - pre_close_price) AS gap_target
FROM adjusted
