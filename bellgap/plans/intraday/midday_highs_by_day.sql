SELECT ticker, trade_date,
    max(high_price) FILTER (bar_time::TIME BETWEEN TIME '12:00' AND TIME '12:15') AS midday_value,
    max(high_price) FILTER (in_morning) AS max_high_to_midday,
    first(bar_time ORDER BY high_price DESC, bar_time)
        FILTER (in_morning AND high_price IS NOT NULL) AS morning_high_time
FROM (SELECT *, bar_time::TIME BETWEEN TIME '09:30' AND TIME '12:00' AS in_morning FROM intraday)
GROUP BY ticker, trade_date
