WITH bars (bar_kind, ticker, bar_time, o, h, l, c, volume) AS (
    SELECT 'daily', ticker, trade_date::TIMESTAMP, open_price, high_price, low_price, close_price,
        volume
    FROM daily
    UNION ALL
    SELECT 'intraday', ticker, bar_time, open_price, high_price, low_price, close_price, volume
    FROM intraday
)
SELECT * FROM (
    SELECT bar_kind, ticker, bar_time, unnest([
        CASE WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'missing_price' END,
        CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'nonpositive_price' END,
        CASE WHEN h < l THEN 'high_below_low' END,
        CASE WHEN o > h OR o < l OR c > h OR c < l THEN 'outside_range' END,
        CASE WHEN volume IS NULL THEN 'missing_volume' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ]) AS rule_name
    FROM bars
)
WHERE rule_name IS NOT NULL
