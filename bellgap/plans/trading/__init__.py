"""Backtests of gap trading strategies."""
