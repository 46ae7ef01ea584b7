"""Bars, gaps and feed coverage computed from tick data."""
