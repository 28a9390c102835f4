"""Column names, grouping keys and schemas shared across the library."""

REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

# Identifies a track: one vehicle on one highway in one direction.
TRACK_KEY = ("vid", "xway", "dir")
# Identifies a road: one direction of a highway.
ROAD_KEY = ("xway", "dir")
# Identifies a one-mile segment of a road.
SEGMENT_KEY = ("xway", "dir", "seg")
# Uniquely identifies a stop.
STOP_KEY = ("vid", "xway", "dir", "pos", "start_time")

REPORT_SCHEMA = (
    "time INT, vid BIGINT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"
)
NUMBERED_REPORT_SCHEMA = f"arrival_no BIGINT, {REPORT_SCHEMA}"
SPEED_FINE_SCHEMA = "time INT, vid BIGINT, xway INT, seg INT, dir INT, spd INT"
AVG_SPEED_FINE_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway INT, dir INT, avg_spd DOUBLE"
)
ACCIDENT_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway INT, seg INT, dir INT, pos INT"
)
