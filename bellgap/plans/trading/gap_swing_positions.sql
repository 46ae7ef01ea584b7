WITH RECURSIVE signals AS MATERIALIZED (
    SELECT g.ticker, g.trade_date, g.open_price, g.gap_target, g.bar_no,
        min(d.bar_no) FILTER (d.close_price > g.gap_target) AS target_no,
        coalesce(target_no, g.bar_no + 9) AS exit_no
    FROM gap_days g
    JOIN all_days d ON d.ticker = g.ticker AND d.bar_no BETWEEN g.bar_no AND g.bar_no + 9
    GROUP BY g.ticker, g.trade_date, g.open_price, g.gap_target, g.bar_no
),
entries AS (
    SELECT * FROM signals QUALIFY bar_no = min(bar_no) OVER (PARTITION BY ticker)
    UNION ALL
    SELECT s.*
    FROM entries e JOIN signals s ON s.ticker = e.ticker AND s.bar_no > e.exit_no
    QUALIFY s.bar_no = min(s.bar_no) OVER (PARTITION BY s.ticker)
)
SELECT e.ticker, e.trade_date AS entry_date, e.open_price AS entry_price, e.gap_target,
    x.trade_date AS exit_date, x.close_price AS exit_price,
    CASE WHEN target_no IS NOT NULL THEN 'target' WHEN x.bar_no IS NULL THEN 'open' ELSE 'timeout'
        END AS exit_reason,
    (
        SELECT count(*) FROM signals s
        WHERE s.ticker = e.ticker AND s.bar_no > e.bar_no AND s.bar_no <= e.exit_no
    ) AS skipped_signals
FROM entries e LEFT JOIN all_days x ON x.ticker = e.ticker AND x.bar_no = e.exit_no
