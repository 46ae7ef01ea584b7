WITH classed AS (
    SELECT ticker, was_hit,
        coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown') AS sector,
        CASE WHEN market_cap > 0 THEN length(market_cap::VARCHAR)::INT ELSE 0 END AS cap_digits
    FROM scored_days LEFT JOIN last_good_lookups USING (ticker)
    WHERE observed
)
SELECT group_level, sector, cap_digits, count(DISTINCT ticker) AS tickers,
    count(*) AS observed_days, count(*) FILTER (was_hit) AS hit_days,
    hit_days / observed_days AS hit_rate
FROM (
    SELECT 'sector_cap' AS group_level, sector, cap_digits, ticker, was_hit FROM classed
    UNION ALL SELECT 'sector', sector, -1, ticker, was_hit FROM classed
    UNION ALL SELECT 'cap', '*', cap_digits, ticker, was_hit FROM classed
    UNION ALL SELECT 'all', '*', -1, ticker, was_hit FROM classed
)
GROUP BY group_level, sector, cap_digits
