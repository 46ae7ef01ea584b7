SELECT * FROM co_gap_links WHERE ticker_a < ticker_b
