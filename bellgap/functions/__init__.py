"""Column expressions for exchange time, gap calculations and strict string parsing."""
