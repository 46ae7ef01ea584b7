WITH early_days AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev
    FROM (
        SELECT * FROM daily_fetches
        WHERE fetched_at < TIMESTAMP '2024-12-01'
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, trade_date)
    )
),
early_bars AS (
    SELECT * FROM intraday_fetches
    WHERE fetched_at < TIMESTAMP '2024-12-01' AND bar_time::TIME < TIME '12:30'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, bar_time)
),
labelled AS (
    SELECT 'old' AS state, ticker, trade_date,
        coalesce(b.close_price::FLOAT::DOUBLE > prev + 0.2 * (d.open_price - prev), false) AS wins
    FROM early_days d JOIN early_bars b USING (ticker, trade_date)
    WHERE ((d.open_price - prev) / nullif(prev, 0)) * 100 BETWEEN -8 AND -2
    UNION ALL
    SELECT 'new', ticker, trade_date, wins FROM gap_mornings
),
states AS (
    SELECT state, ticker, trade_date,
        CASE WHEN bool_and(wins) THEN 'win' WHEN bool_or(wins) THEN 'Win' ELSE 'lose' END
            AS outcome,
        count(*) FILTER (wins) AS win_bars, count(*) FILTER (NOT wins) AS lose_bars
    FROM labelled
    GROUP BY state, ticker, trade_date
)
SELECT ticker, trade_date,
    CASE
        WHEN o.state IS NULL THEN 'insert'
        WHEN n.state IS NULL THEN 'delete'
        WHEN o.win_bars = n.win_bars AND o.lose_bars = n.lose_bars THEN 'same'
        ELSE 'update'
    END AS change_kind,
    o.outcome AS old_outcome, o.win_bars AS old_win_bars, o.lose_bars AS old_lose_bars,
    n.outcome AS new_outcome, n.win_bars AS new_win_bars, n.lose_bars AS new_lose_bars
FROM (SELECT * FROM states WHERE state = 'old') o
FULL JOIN (SELECT * FROM states WHERE state = 'new') n USING (ticker, trade_date)
