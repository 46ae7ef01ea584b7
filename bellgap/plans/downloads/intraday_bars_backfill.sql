SELECT * FROM served_bars
