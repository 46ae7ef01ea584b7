WITH feed AS (
    SELECT ticker, time_bucket(INTERVAL 5 MINUTE, trade_time) AS bar_time,
        min(price) AS lowest, max(price) AS highest, sum(quantity) AS quantity
    FROM trades
    GROUP BY ALL
)
SELECT ticker, bar_time::DATE AS trade_date,
    count(*) FILTER (fetched_at IS NOT NULL AND quantity IS NOT NULL) AS shared_bars,
    count(*) FILTER (quantity IS NULL) AS provider_only_bars,
    count(*) FILTER (fetched_at IS NULL) AS feed_only_bars,
    count(*) FILTER (lowest < low_price OR highest > high_price) AS range_conflicts,
    count(*) FILTER (quantity > volume) AS volume_conflicts
FROM intraday FULL JOIN feed USING (ticker, bar_time)
GROUP BY 1, 2
HAVING count(fetched_at) > 0 AND count(quantity) > 0
