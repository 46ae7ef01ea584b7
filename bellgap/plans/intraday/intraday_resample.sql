SELECT ticker, interval_minutes,
    time_bucket(to_minutes(interval_minutes), b.bar_time, trade_date + TIME '09:15') AS bar_time,
    first(open_price ORDER BY b.bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY b.bar_time) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS source_bars
FROM (SELECT *, unnest([15, 30, 60]) AS interval_minutes FROM intraday) b
WHERE b.bar_time::TIME >= TIME '09:15' AND b.bar_time::TIME < TIME '15:30'
GROUP BY 1, 2, 3
