"""Machine learning jobs. Their output is deterministic across reruns."""

from bellgap.models.gap_forecasts import gap_fill_classifier, gap_recovery_regression
from bellgap.models.misprints import bad_bar_detector
from bellgap.models.mornings import morning_shape_clusters, similar_gap_mornings
from bellgap.models.volume_forecast import next_day_volume_forecast

__all__ = [
    "bad_bar_detector",
    "gap_fill_classifier",
    "gap_recovery_regression",
    "morning_shape_clusters",
    "next_day_volume_forecast",
    "similar_gap_mornings",
]
