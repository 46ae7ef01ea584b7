SELECT g.ticker, g.trade_date, g.pre_close_price,
    min(d.trade_date) FILTER (d.high_price >= g.pre_close_price) AS closed_on,
    coalesce(min(d.bar_no) FILTER (d.high_price >= g.pre_close_price), max(d.bar_no)) - g.bar_no
        AS sessions_waited
FROM gap_days g JOIN all_days d ON d.ticker = g.ticker AND d.bar_no >= g.bar_no
GROUP BY g.ticker, g.trade_date, g.pre_close_price, g.bar_no
