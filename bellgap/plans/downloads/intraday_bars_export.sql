SELECT * EXCLUDE (trade_date) FROM served_bars WHERE trade_date = DATE '2024-12-27'
