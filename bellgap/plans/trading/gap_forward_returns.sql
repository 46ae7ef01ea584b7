SELECT CASE WHEN was_hit THEN 'hit' WHEN observed THEN 'miss' ELSE 'unobserved' END
        AS morning_result,
    horizon,
    count(*) AS gap_days,
    count(*) FILTER (later.close_price > d.close_price) AS gains,
    avg(((later.close_price - d.close_price) / d.close_price) * 100) AS mean_return_percent
FROM (SELECT *, unnest([1, 5, 10]) AS horizon FROM scored_days) d
JOIN all_days later ON later.ticker = d.ticker AND later.bar_no = d.bar_no + horizon
WHERE d.close_price > 0 AND later.close_price > 0
GROUP BY morning_result, horizon
