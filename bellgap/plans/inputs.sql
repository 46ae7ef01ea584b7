-- The views of the raw tables that the statements beside the jobs build on.
WITH listed AS (
    SELECT DISTINCT symbol || '.NS' AS ticker FROM equity_list WHERE trim(symbol, ' ') <> ''
),

daily_fetches AS (
    SELECT DISTINCT ticker, trade_date,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
        CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        volume, fetched_at
    FROM daily_bars
),
daily AS (
    SELECT * FROM daily_fetches
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, trade_date)
),
all_days AS (
    SELECT *,
        ((open_price - pre_close_price) / nullif(pre_close_price, 0)) * 100 AS gap_percent,
        pre_close_price + 0.2 * (open_price - pre_close_price) AS gap_target
    FROM (
        SELECT *,
            row_number() OVER history AS bar_no,
            lag(close_price) OVER history AS pre_close_price,
            avg(volume) OVER (history ROWS 29 PRECEDING) AS avg_volume_30
        FROM daily
        WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
    )
),
gap_days AS (
    SELECT * FROM all_days WHERE gap_percent BETWEEN -8 AND -2
),
recent_metrics AS (
    SELECT ticker, trade_date,
        ((open_price - pre_close_price) / nullif(pre_close_price, 0)) * 100 AS gap_percent,
        pre_close_price + 0.2 * (open_price - pre_close_price) AS gap_target,
        pre_close_price, open_price, close_price, avg_volume_30
    FROM (
        SELECT *,
            lag(close_price) OVER recent AS pre_close_price,
            avg(volume) OVER (recent ROWS 29 PRECEDING) AS avg_volume_30
        FROM daily JOIN listed USING (ticker)
        WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 3 MONTH FROM daily_bars)
        WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date)
    )
),

priced_nights AS (
    SELECT ticker, trade_date, coalesce(o, c) AS after, lag(coalesce(c, o)) OVER history AS before,
        [lag(CASE WHEN c > 0 THEN o END) OVER history, lag(coalesce(c, o), 2) OVER history]
            AS earlier,
        [CASE WHEN o > 0 THEN c END, lead(coalesce(o, c)) OVER history] AS later
    FROM (
        SELECT ticker, trade_date, CASE WHEN open_price > 0 THEN open_price END AS o,
            CASE WHEN close_price > 0 THEN close_price END AS c
        FROM daily
        WHERE open_price > 0 OR close_price > 0
    )
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
),
price_splits AS (
    SELECT ticker, trade_date, arg_min(ratio, abs(after * ratio / before - 1)) AS split_ratio
    FROM (
        SELECT *, unnest([
            0.01, 0.02, 0.05, 0.1, 0.2, 0.25, 1 / 3, 0.5, 1.5, 2, 2.5, 3, 4, 5, 10, 20, 50, 100
        ]) AS ratio
        FROM priced_nights
        WHERE list_bool_or([
                greatest(p / before, before / p) < least(1.5, greatest(p / after, after / p))
                FOR p IN earlier
            ])
            AND list_bool_or([
                greatest(p / after, after / p) < least(1.5, greatest(p / before, before / p))
                FOR p IN later
            ])
    )
    WHERE abs(after * ratio / before - 1) <= 0.1
    GROUP BY ticker, trade_date
),
confirmed_actions AS (
    SELECT *, (
        SELECT min(trade_date) FROM daily d WHERE d.ticker = a.ticker AND d.trade_date >= a.ex_date
    ) AS trade_date
    FROM (
        SELECT * FROM corporate_actions
        QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY announced_at DESC) = 1
    ) a
    WHERE status = 'confirmed'
),
notice_splits AS (
    SELECT ticker, trade_date, product(shares_after / shares_before) AS notice_ratio
    FROM confirmed_actions JOIN all_days USING (ticker, trade_date)
    WHERE action_type = 'split' AND shares_before > 0 AND shares_after > 0 AND bar_no > 1
    GROUP BY ALL
),

intraday_fetches AS (
    SELECT DISTINCT ticker,
        bar_time_utc + INTERVAL 330 MINUTE AS bar_time,
        (bar_time_utc + INTERVAL 330 MINUTE)::DATE AS trade_date,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
        CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        volume, fetched_at
    FROM intraday_bars
),
intraday AS (
    SELECT * FROM intraday_fetches
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, bar_time)
),
gap_mornings AS (
    SELECT d.*, b.bar_time, b.open_price AS bar_open, b.close_price AS bar_close,
        b.volume AS bar_volume,
        coalesce(b.close_price > d.gap_target, false) AS is_hit,
        coalesce(b.close_price::FLOAT::DOUBLE > d.gap_target, false) AS wins
    FROM gap_days d JOIN intraday b USING (ticker, trade_date)
    WHERE b.bar_time::TIME < TIME '12:30'
),
scored_days AS (
    SELECT d.*, floor(gap_percent)::INT AS gap_bucket, m.bars IS NOT NULL AS observed,
        m.first_hit_time IS NOT NULL AS was_hit, m.first_hit_time
    FROM gap_days d
    LEFT JOIN (
        SELECT ticker, trade_date, count(*) AS bars, min(bar_time) FILTER (is_hit) AS first_hit_time
        FROM gap_mornings
        GROUP BY ALL
    ) m USING (ticker, trade_date)
),
gap_trades AS (
    SELECT ticker, trade_date, gap_target, open_price AS entry_price, bar_time AS exit_time,
        bar_close AS exit_price
    FROM gap_mornings
    WHERE bar_close > 0
    WINDOW morning AS (PARTITION BY ticker, trade_date)
    QUALIFY bar_time = coalesce(
        min(CASE WHEN is_hit THEN bar_time END) OVER morning, max(bar_time) OVER morning
    )
),

last_lookups AS (
    SELECT * FROM ticker_info
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
),
last_good_lookups AS (
    SELECT * FROM ticker_info
    WHERE fetch_error IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
),
served_bars AS (
    SELECT ticker, bar_time, open_price, close_price, volume, market_cap, sector, short_name,
        trade_date
    FROM intraday JOIN listed USING (ticker) LEFT JOIN last_lookups USING (ticker)
    WHERE fetch_error IS NULL
),

split_lines AS (
    SELECT *, [
        nullif(CASE WHEN f[2] = '"' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END, '')
        FOR f IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
    ] AS fields
    FROM bar_csv_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 8 THEN 'field_count'
        WHEN fields[1] = 'Ticker' AND fields[2] = 'Date' THEN 'header'
        WHEN fields[1] IS NULL THEN 'no_ticker'
        WHEN bar_time IS NULL OR year(bar_time) < 1
            OR strftime(bar_time, '%Y-%m-%d %H:%M:%S') <> fields[2][:19] THEN 'bad_time'
    END AS reason
    FROM (SELECT *, try_strptime(fields[2][:19], '%Y-%m-%d %H:%M:%S') AS bar_time FROM split_lines)
),
saved_bars AS (
    SELECT fields[1] AS ticker, bar_time, prices[1] AS open_price, prices[2] AS close_price,
        counts[1] AS volume, counts[2] AS market_cap, fields[7] AS sector, fields[8] AS short_name,
        bar_time::DATE AS trade_date, file_path, line_no
    FROM (
        SELECT *,
            [
                CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
                FOR f IN fields[3:4]
            ] AS prices,
            [
                try_cast(regexp_extract(f, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) FOR f IN fields[5:6]
            ] AS counts
        FROM checked_lines
        WHERE reason IS NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY fields[1], bar_time ORDER BY file_path DESC, line_no DESC
    ) = 1
),

report_bars AS (
    SELECT m.*, b.origin, b.bar_time, b.open_price AS bar_open, b.close_price AS bar_close,
        b.volume AS bar_volume, b.market_cap, b.sector, b.short_name,
        avg(CASE WHEN b.close_price::FLOAT::DOUBLE > m.gap_target THEN 1 ELSE 0 END)
            OVER (PARTITION BY b.origin, ticker, trade_date) AS win_share
    FROM recent_metrics m
    JOIN (
        SELECT 'csv' AS origin, * FROM saved_bars
        UNION ALL BY NAME
        SELECT 'download' AS origin, * FROM served_bars
    ) b USING (ticker, trade_date)
    WHERE m.gap_percent BETWEEN -8 AND -2 AND b.bar_time::TIME < TIME '12:30'
),
reports AS (
    SELECT origin, ticker, trade_date,
        CASE WHEN win_share > 0 THEN 'Win' ELSE 'lose' END AS final_outcome,
        gap_percent, gap_target, pre_close_price, open_price, close_price, avg_volume_30,
        strftime(bar_time, '%Y-%m-%d %H:%M:%S') AS bar_time_text,
        bar_open, bar_close, bar_volume, market_cap, sector, short_name, bar_time
    FROM report_bars
    WHERE (win_share > 0 AND win_share < 1 AND bar_close > gap_target)
        OR (win_share = 0 AND bar_close < gap_target)
    QUALIFY row_number() OVER (
        PARTITION BY origin, ticker, trade_date
        ORDER BY CASE WHEN win_share = 0 THEN bar_close END DESC, bar_time
    ) = 1
),

co_gap_links AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_days,
        count(*) / (a.dates + b.dates - count(*)) AS similarity
    FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS dates FROM gap_days) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY ticker) AS dates FROM gap_days) b USING (trade_date)
    WHERE a.ticker <> b.ticker AND a.dates >= 10 AND b.dates >= 10
    GROUP BY a.ticker, b.ticker, a.dates, b.dates
    HAVING 10 * count(*) >= 7 * (a.dates + b.dates - count(*))
),

trades AS (
    SELECT DISTINCT *,
        traded_at + INTERVAL 330 MINUTE AS trade_time,
        (traded_at + INTERVAL 330 MINUTE)::DATE AS trade_date
    FROM trade_ticks
    WHERE isfinite(price) AND price > 0 AND quantity > 0
)
