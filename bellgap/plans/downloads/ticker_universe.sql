SELECT symbol || '.NS' AS ticker, symbol, count(*) AS list_rows
FROM equity_list
WHERE trim(symbol, ' ') <> ''
GROUP BY symbol
