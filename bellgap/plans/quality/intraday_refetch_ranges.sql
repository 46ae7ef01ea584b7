WITH mornings AS (
    SELECT ticker, trade_date,
        39 - count(bar_close) FILTER (
            bar_time::TIME >= TIME '09:15' AND bar_time = time_bucket(INTERVAL 5 MINUTE, bar_time)
        ) AS missing_slots
    FROM gap_days d LEFT JOIN gap_mornings USING (ticker, trade_date)
    GROUP BY ticker, trade_date
),
starts AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) > 7 AS far
    FROM mornings
    WHERE missing_slots > 0
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) + 1 AS end_date,
    count(*) AS gap_days, sum(missing_slots)::BIGINT AS missing_slots
FROM (
    SELECT *, count(*) FILTER (far) OVER (PARTITION BY ticker ORDER BY trade_date) AS request
    FROM starts
)
GROUP BY ticker, request
