"""The gap-fill report, its variants and its intermediate stages."""
