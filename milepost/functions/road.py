"""Row-level predicates and derived columns for position reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.numbers import wide
from milepost.rules import (
    CONTROL_ZONE,
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    RADAR_LIMIT_MPH,
    WESTBOUND,
    Zone,
)


def is_speeding(limit_mph: int = RADAR_LIMIT_MPH) -> Column:
    """Whether the report is above the limit; the limit itself is legal."""
    return F.col("spd") > limit_mph


def in_zone(zone: Zone = CONTROL_ZONE) -> Column:
    """Return whether the report's segment is within the control zone."""
    return F.col("seg").between(zone.first_seg, zone.last_seg)


def on_travel_lane(lane_col: str = "lane") -> Column:
    """Return whether the lane is a travel lane, between the entry and exit ramps."""
    return F.col(lane_col).between(ENTRY_LANE + 1, EXIT_LANE - 1)


def has_valid_direction() -> Column:
    """Return whether the direction is east or west, which is required to order positions."""
    return F.col("dir").isin(EASTBOUND, WESTBOUND)


def direction_sign() -> Column:
    """Return +1 for eastbound (increasing positions), -1 for westbound, and null otherwise."""
    return F.when(F.col("dir") == EASTBOUND, 1).when(F.col("dir") == WESTBOUND, -1)


def directed_position(pos: Column | str = "pos") -> Column:
    """Return the position, signed so that it always increases in the direction of travel."""
    return wide(pos) * direction_sign()
