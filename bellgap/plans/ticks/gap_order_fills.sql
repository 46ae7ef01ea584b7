WITH day_trades AS (
    SELECT ticker, trade_date, gap_target, trade_time, price, quantity,
        row_number() OVER day AS n, sum(quantity) OVER day - quantity AS before
    FROM trades JOIN gap_days USING (ticker, trade_date)
    WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY trade_time, trade_id)
),
buys AS (
    SELECT ticker, trade_date, gap_target, sum(least(quantity, 100 - before)) AS bought,
        sum(price * least(quantity, 100 - before)) / bought AS buy_price, max(n) AS last_buy
    FROM day_trades
    WHERE trade_time::TIME < TIME '09:30' AND before < 100
    GROUP BY ticker, trade_date, gap_target
),
starts AS (
    SELECT ticker, trade_date, min(n) AS first_sale, min(before + bought) AS sold_out
    FROM day_trades JOIN buys USING (ticker, trade_date, gap_target)
    WHERE n > last_buy AND (price > gap_target OR trade_time::TIME >= TIME '12:30')
    GROUP BY ticker, trade_date
),
sales AS (
    SELECT ticker, trade_date, min(trade_time) AS sell_start,
        sum(least(quantity, sold_out - before)) AS sold,
        sum(price * least(quantity, sold_out - before)) / sold AS sell_price
    FROM day_trades JOIN starts USING (ticker, trade_date)
    WHERE n >= first_sale AND before < sold_out
    GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, gap_target, bought::BIGINT AS bought_shares, buy_price, sell_start,
    coalesce(sold, 0)::BIGINT AS sold_shares, sell_price
FROM buys LEFT JOIN sales USING (ticker, trade_date)
