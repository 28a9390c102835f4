"""Road geometry and default enforcement rules."""

from dataclasses import dataclass

# A segment is one mile long; positions are measured in feet from the western end.
FEET_PER_MILE = 5280
NUM_SEGMENTS = 100
EASTBOUND, WESTBOUND = 0, 1
ENTRY_LANE, EXIT_LANE = 0, 4

# Vehicles report every 30 seconds, with a one-second tolerance before a report counts as missing.
REPORT_INTERVAL_SECONDS = 30
MAX_GAP_SECONDS = 31

# Speeds strictly above this limit trigger a radar fine.
RADAR_LIMIT_MPH = 90
# Number of consecutive reports at the same position that triggers an accident alert.
MIN_ALERT_REPORTS = 4


@dataclass(frozen=True)
class Zone:
    """An average-speed control zone, applied to every highway in both directions.

    The segment range is inclusive. A mean speed of exactly ``limit_mph`` is fined unless
    ``fine_at_limit`` is false. A gap of more than ``max_gap_seconds`` starts a new pass.
    """

    first_seg: int = 52
    last_seg: int = 56
    limit_mph: float = 60
    fine_at_limit: bool = True
    max_gap_seconds: int = MAX_GAP_SECONDS

    def __post_init__(self) -> None:
        if self.first_seg > self.last_seg:
            raise ValueError(
                f"first_seg {self.first_seg} lies east of last_seg {self.last_seg}"
            )

    @property
    def length(self) -> int:
        """The number of segments that a complete pass must report from."""
        return self.last_seg - self.first_seg + 1


CONTROL_ZONE = Zone()
