"""Spark jobs for opening-gap analytics on equity bars and trades."""

from bellgap.settings import STANDARD_RULE, GapRule

__all__ = ["STANDARD_RULE", "GapRule"]
