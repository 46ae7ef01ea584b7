WITH marked AS (
    SELECT *,
        row_number() OVER by_fetch = 1
            OR sector IS DISTINCT FROM lag(sector) OVER by_fetch
            OR short_name IS DISTINCT FROM lag(short_name) OVER by_fetch AS starts_version
    FROM (
        SELECT DISTINCT ticker, fetched_at, sector, short_name
        FROM ticker_info
        WHERE fetch_error IS NULL
    )
    WINDOW by_fetch AS (PARTITION BY ticker ORDER BY fetched_at)
),
numbered AS (
    SELECT *, sum(starts_version::INT) OVER (PARTITION BY ticker ORDER BY fetched_at) AS version_no
    FROM marked
)
SELECT ticker, version_no::INT AS version_no, sector, short_name, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to,
    count(*) AS lookups
FROM numbered
GROUP BY ticker, numbered.version_no, sector, short_name
