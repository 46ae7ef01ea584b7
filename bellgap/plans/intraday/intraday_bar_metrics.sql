SELECT ticker, bar_time,
    ((open_price - lag(close_price) OVER by_time) / nullif(lag(close_price) OVER by_time, 0)) * 100
        AS gap_percent,
    max(CASE WHEN bar_time::TIME BETWEEN TIME '12:00' AND TIME '12:15' THEN high_price END)
        OVER (PARTITION BY ticker) AS midday_value,
    max(CASE WHEN bar_time::TIME BETWEEN TIME '09:30' AND TIME '12:00' THEN high_price END)
        OVER (PARTITION BY ticker) AS max_high_to_midday
FROM intraday
WINDOW by_time AS (PARTITION BY ticker ORDER BY bar_time)
