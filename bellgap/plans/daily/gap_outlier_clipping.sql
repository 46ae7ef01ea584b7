WITH RECURSIVE passes AS (
    SELECT ticker, trade_date, gap_percent, 0 AS round_no, 0.0::DOUBLE AS z_score, true AS go_on
    FROM all_days
    WHERE gap_percent IS NOT NULL
    UNION ALL
    SELECT *, bool_or(abs(z_score) > 4) OVER (PARTITION BY ticker)
    FROM (
        SELECT ticker, trade_date, gap_percent, round_no + 1,
            (gap_percent - avg(gap_percent) OVER remaining)
                / nullif(stddev_samp(gap_percent) OVER remaining, 0) AS z_score
        FROM passes
        WHERE go_on AND abs(passes.z_score) <= 4
        WINDOW remaining AS (PARTITION BY ticker)
    )
)
SELECT ticker, trade_date, gap_percent, round_no, z_score FROM passes WHERE abs(z_score) > 4
