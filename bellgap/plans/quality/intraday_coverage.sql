WITH slots AS (
    SELECT ticker, trade_date,
        unnest(range(trade_date + TIME '09:15', trade_date + TIME '12:30', INTERVAL 5 MINUTE))
            AS bar_time
    FROM gap_days
),
holes AS (
    SELECT ticker, trade_date, covered_so_far,
        count(*) FILTER (close_price IS NULL) AS hole,
        min(bar_time) FILTER (close_price IS NULL) AS hole_start
    FROM (
        SELECT *,
            count(close_price) OVER (PARTITION BY ticker, trade_date ORDER BY bar_time)
                AS covered_so_far
        FROM slots LEFT JOIN intraday USING (ticker, trade_date, bar_time)
    )
    GROUP BY ALL
)
SELECT ticker, trade_date, max(covered_so_far)::INT AS covered_slots,
    max(hole)::INT AS longest_hole, min(hole_start) AS first_missing_time
FROM holes
GROUP BY ticker, trade_date
