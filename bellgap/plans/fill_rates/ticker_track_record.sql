WITH market AS (
    SELECT d.trade_date, avg(p.was_hit::INT) AS market_hit_rate
    FROM (SELECT DISTINCT trade_date FROM gap_days) d
    JOIN scored_days p ON p.observed AND p.trade_date < d.trade_date
    GROUP BY d.trade_date
)
SELECT d.ticker, d.trade_date, count(p.ticker) AS prior_days,
    count(*) FILTER (p.was_hit) AS prior_hits,
    prior_hits / nullif(prior_days, 0) AS prior_hit_rate,
    max(p.trade_date) FILTER (p.was_hit) AS last_hit_date,
    market_hit_rate
FROM gap_days d
LEFT JOIN market USING (trade_date)
LEFT JOIN scored_days p ON p.observed AND p.ticker = d.ticker AND p.trade_date < d.trade_date
GROUP BY d.ticker, d.trade_date, market_hit_rate
