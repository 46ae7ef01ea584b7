"""Exchange constants and gap study settings."""

from dataclasses import dataclass
from datetime import time, timedelta

# Exchange: ticker suffix, UTC offset and local session hours.
TICKER_SUFFIX = ".NS"
UTC_OFFSET = timedelta(hours=5, minutes=30)
SESSION_OPEN = time(9, 15)
SESSION_CLOSE = time(15, 30)

# Study: bar interval, months of daily history and window size of the rolling average volume.
BAR_MINUTES = 5
HISTORY_MONTHS = 3
VOLUME_BARS = 30

# Local time ranges for the morning high and the midday high, inclusive at both ends.
MORNING_RANGE = (time(9, 30), time(12, 0))
MIDDAY_RANGE = (time(12, 0), time(12, 15))


@dataclass(frozen=True)
class GapRule:
    """Parameters that define a gap day, its price target and its cutoff time.

    Attributes:
        band_low: Lower bound of a qualifying gap, as a percentage of the previous close.
        band_high: Upper bound of a qualifying gap, as a percentage of the previous close.
        target_fraction: Fraction of the gap still open at the target; 0.2 means 80% filled.
        cutoff: Local time at which the morning window ends (exclusive).
        report_all_win: Whether the main report includes days on which every morning bar wins.
    """

    band_low: float = -8.0
    band_high: float = -2.0
    target_fraction: float = 0.2
    cutoff: time = time(12, 30)
    report_all_win: bool = False

    def __post_init__(self) -> None:
        if self.band_low > self.band_high:
            raise ValueError(
                f"band_low {self.band_low} lies above band_high {self.band_high}"
            )


STANDARD_RULE = GapRule()
