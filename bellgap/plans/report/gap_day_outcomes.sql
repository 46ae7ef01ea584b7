SELECT ticker, trade_date,
    count(*) FILTER (wins) AS win_bars,
    count(*) FILTER (NOT wins) AS lose_bars,
    count(DISTINCT wins)::INT AS distinct_outcomes,
    CASE WHEN bool_and(wins) THEN 'win' WHEN bool_or(wins) THEN 'Win' ELSE 'lose' END
        AS final_outcome
FROM gap_mornings
GROUP BY ticker, trade_date
