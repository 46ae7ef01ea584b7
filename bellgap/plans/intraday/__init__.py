"""Metrics computed from five-minute bars."""
