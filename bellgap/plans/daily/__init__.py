"""Screens and metrics computed from each ticker's daily bars."""
