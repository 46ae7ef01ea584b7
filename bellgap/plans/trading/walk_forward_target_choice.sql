WITH factors AS (
    SELECT date_trunc('week', trade_date)::DATE AS week_start, target_percent,
        coalesce(
            first(bar_close ORDER BY bar_time) FILTER (
                bar_close > pre_close_price + target_percent / 100 * (open_price - pre_close_price)
            ),
            last(bar_close ORDER BY bar_time)
        ) / open_price AS factor
    FROM (SELECT *, unnest([0, 20, 40, 60]) AS target_percent FROM gap_mornings)
    WHERE bar_close > 0
    GROUP BY ticker, trade_date, open_price, target_percent
),
tested AS (
    SELECT week_start, target_percent, count(*) AS test_days, avg(factor) AS test_factor
    FROM factors
    GROUP BY ALL
),
best AS (
    SELECT t.week_start, t.target_percent, count(*) AS train_days, avg(factor) AS train_factor,
        test_days, test_factor
    FROM tested t
    JOIN factors f ON f.target_percent = t.target_percent AND f.week_start < t.week_start
    GROUP BY t.week_start, t.target_percent, test_days, test_factor
    QUALIFY train_factor >= max(avg(factor)) OVER (PARTITION BY t.week_start) - 0.000000001
)
SELECT * FROM best QUALIFY target_percent = min(target_percent) OVER (PARTITION BY week_start)
