SELECT *,
    count(*) OVER same_sector AS peers,
    median(gap_percent) OVER same_sector AS sector_median_gap,
    rank() OVER (same_sector ORDER BY gap_percent) AS sector_rank
FROM (
    SELECT ticker, trade_date, coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown') AS sector,
        gap_percent
    FROM all_days LEFT JOIN last_good_lookups USING (ticker)
    WHERE gap_percent IS NOT NULL
)
WINDOW same_sector AS (PARTITION BY sector, trade_date)
QUALIFY gap_percent BETWEEN -8 AND -2
