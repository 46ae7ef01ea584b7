"""Gap comparisons across tickers, sectors and the whole market."""
