WITH matched AS (
    SELECT ticker, trade_date, gap_percent, gap_target, b.bar_time, b.close_price AS bar_close,
        CASE WHEN gap_percent < 0 THEN 'down' ELSE 'up' END AS direction,
        CASE WHEN gap_percent < 0 THEN bar_close > gap_target ELSE bar_close < gap_target END AS hit
    FROM all_days JOIN intraday b USING (ticker, trade_date)
    WHERE abs(gap_percent) BETWEEN 2 AND 8
        AND b.bar_time::TIME < TIME '12:30' AND b.close_price IS NOT NULL
)
SELECT ticker, trade_date, direction, gap_percent, gap_target,
    CASE WHEN hit THEN 'win' ELSE 'lose' END AS outcome, bar_time, bar_close
FROM matched
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY hit DESC,
        CASE WHEN NOT hit AND direction = 'down' THEN bar_close END DESC,
        CASE WHEN NOT hit AND direction = 'up' THEN bar_close END,
        bar_time
) = 1
