"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Two invariants keep groups small, however skewed the raw tables are. After repeated fetches are
deduplicated, a ticker has at most one daily bar per date, and a ticker-day has about one bar per
five minutes. Windows and arrays are used only over these calendar-bounded groups.
Groups that grow with the market, such as a date, a sector or a ticker's trades, are pre-aggregated
before the shuffle or split into smaller groups; see `skew` for the helpers.
"""
