SELECT ticker, count(*) AS gap_days, avg(gap_percent) AS mean_gap_percent,
    count(*) FILTER (observed) AS observed_days,
    count(*) FILTER (was_hit) AS hit_days,
    hit_days / nullif(observed_days, 0) AS hit_rate,
    median((epoch_us(first_hit_time) - epoch_us(trade_date + TIME '09:15')) / 60000000)
        AS median_minutes_to_hit
FROM scored_days
GROUP BY ticker
