WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM co_gap_links
),
reachable (ticker, other) AS (
    SELECT ticker_a, ticker_a FROM links
    UNION
    SELECT ticker, ticker_b FROM reachable JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE ticker_a = ticker) AS links
FROM reachable
GROUP BY ticker
