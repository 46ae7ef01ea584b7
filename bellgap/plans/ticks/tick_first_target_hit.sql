WITH mornings AS (
    SELECT ticker, trade_date, gap_target, trade_id, trade_time, price, quantity,
        sum((price > gap_target)::INT)
            OVER (PARTITION BY ticker, trade_date ORDER BY traded_at, trade_id) AS hits_so_far
    FROM gap_days JOIN trades USING (ticker, trade_date)
    WHERE trade_time::TIME < TIME '12:30'
)
SELECT ticker, trade_date, gap_target,
    min(trade_id) FILTER (hits_so_far = 1 AND price > gap_target) AS hit_trade_id,
    min(trade_time) FILTER (hits_so_far = 1 AND price > gap_target) AS hit_time,
    min(price) FILTER (hits_so_far = 1 AND price > gap_target) AS hit_price,
    count(*) FILTER (hits_so_far = 0) AS trades_before,
    coalesce(sum(quantity) FILTER (hits_so_far = 0), 0)::BIGINT AS quantity_before
FROM mornings
GROUP BY ticker, trade_date, gap_target
