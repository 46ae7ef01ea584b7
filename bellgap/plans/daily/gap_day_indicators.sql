-- The smoothing is unrolled: each of n moves has the weight (13/14) ^ (n - max(its number, 14)) / 14.
WITH moves AS (
    SELECT ticker, trade_date, row_number() OVER history - 1 AS move_no,
        lag(close_price) OVER history AS c,
        greatest(high_price, c) - least(low_price, c) AS true_range,
        greatest(close_price - c, 0) AS gain, greatest(c - close_price, 0) AS loss
    FROM daily
    WHERE 0 < low_price AND low_price <= close_price AND close_price <= high_price
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
weighted AS (
    SELECT g.ticker, g.trade_date, true_range, gain, loss,
        max(move_no) OVER (PARTITION BY g.ticker, g.trade_date) AS n,
        pow(13 / 14, n - greatest(move_no, 14)) / 14 AS weight
    FROM gap_days g
    JOIN moves m ON m.ticker = g.ticker AND m.trade_date < g.trade_date AND move_no > 0
),
smoothed AS (
    SELECT ticker, trade_date, sum(weight * true_range) AS atr_14, sum(weight * gain) AS gain,
        sum(weight * loss) AS loss
    FROM weighted
    WHERE n >= 14
    GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, gap_percent, atr_14, 100 * gain / nullif(gain + loss, 0) AS rsi_14,
    (open_price - pre_close_price) / nullif(atr_14, 0) AS gap_in_atr
FROM gap_days LEFT JOIN smoothed USING (ticker, trade_date)
