"""Fill rate and time-to-fill statistics for gaps."""
