"""Tables that are updated incrementally as new downloads arrive."""
