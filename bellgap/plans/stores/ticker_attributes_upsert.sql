SELECT ticker, good.market_cap, good.sector, good.short_name, good.fetched_at AS attributes_at,
    latest.fetched_at AS checked_at, latest.fetch_error AS last_error
FROM last_lookups latest LEFT JOIN last_good_lookups good USING (ticker)
