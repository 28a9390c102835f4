"""Small synthetic input tables that cover the edge cases the table schemas allow.

They include ties, heavy duplication, a skewed key, nulls, boundary values for each type and rule,
negative and positive timestamps, and deliberately corrupted feed lines.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.schema import REPORT_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
INT = pa.int32()
LONG = pa.int64()
TEXT = pa.string()
REPORT_COLUMN_TYPES = {name: LONG if name == "vid" else INT for name in REPORT_FIELDS}
TABLE_SCHEMAS = {
    "position_reports": {"arrival_no": LONG, **REPORT_COLUMN_TYPES},
    "late_reports": {"upload_id": LONG, **REPORT_COLUMN_TYPES},
    "report_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "control_zones": {
        "zone_id": LONG,
        "first_seg": INT,
        "last_seg": INT,
        "limit_mph": INT,
    },
    "limit_changes": {
        "change_id": LONG,
        **dict.fromkeys(("time", "xway", "dir", "seg", "limit_mph"), INT),
    },
    "vehicles": {"vid": LONG, "fleet_id": LONG, "vehicle_class": TEXT},
    "stop_reviews": {
        "review_id": LONG,
        "vid": LONG,
        "time": INT,
        "finding": TEXT,
        "note": TEXT,
    },
}

ZONES = [
    (52, 56, 60),
    (52, 56, 80),
    (54, 54, 70),
    (50, 53, 0),
    (56, 52, 60),
    (INT_MIN, INT_MAX, 0),
]
FILE_NAMES = ["a.csv", "A.csv", "_b c+d%20.csv", ".é=1.csv.gz", "007", "e[1]*?:#.csv"]
CORRUPTED_LINES = [
    "",
    ",,,,,,,",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "1,2,99,4,5,6,7",
    "1,2,99,4,5,6,7,8,9",
    "1,2,99,4,5,6,7,8 ",
    "1,2,99,4,5,6,7,8\u2028",
    "1,2,99,4,5,6,7,2147483648",
    '"1",2,99,4,5,6,7,8',
    "1,２,99,4,5,6,7,8",
    "1,2,99,4,5,6,7,8" * 500,
]


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet, leaving it empty unless rows are provided."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    reports = _generate_traffic(rng)
    live = [report for report in reports if rng.random() > 0.03]
    uploads = rng.sample(reports, 150) + sorted(set(reports) - set(live))
    live += [
        report
        for report in rng.sample(live, 80)
        for _ in range(rng.choice([1, 1, 3, 9]))
    ]
    live += [(300, 0, 95, 0, 1, 0, 54, 286_000)] * 150
    live.sort(key=lambda report: report[0] + rng.choice([0] * 12 + [31, 100, 2000]))
    vids = sorted({report[1] for report in live})
    return write_tables(
        data_dir,
        position_reports=[
            (7 * i - 999, *_inject_nulls(rng, r)) for i, r in enumerate(live)
        ],
        late_reports=[(rng.randrange(9), *_inject_nulls(rng, r)) for r in uploads * 2],
        report_lines=_generate_lines(rng, live),
        control_zones=[(i, *zone) for i, zone in enumerate(ZONES)],
        limit_changes=[
            (
                i,
                r[0] - rng.choice([0, r[0] % 600]),
                r[3],
                r[5],
                r[6],
                rng.choice([None, 40, 100]),
            )
            for i, r in enumerate(rng.sample([r for r in live if r[0] > -9999], 200))
        ]
        * 2,
        vehicles=[
            (
                vid,
                rng.choice([None, 1, 2]),
                rng.choice([None, "", " ", " Car", "car", "TRUCK "]),
            )
            for vid in vids[3:]
        ],
        stop_reviews=[
            (i, rng.choice([r[1]] * 9 + [None]), r[0], _random_finding(rng), None)
            for i, r in enumerate(rng.sample(live, 500))
        ]
        * 2,
    )


def _generate_traffic(rng: random.Random) -> list[tuple]:
    vids = [0] * 40 + list(range(1, 60)) + [7, 7, 8, -5, 2**62 + 1, -(2**63)]
    reports = [
        r
        for vid in vids
        for r in _generate_trip(rng, vid, rng.randrange(-1500, 2500, 10))
    ]
    reports += _generate_trip(rng, 70, INT_MIN) + _generate_trip(rng, 71, INT_MAX - 400)
    # Stops with int32 boundary values, and a zone traversal with zero elapsed time.
    for time, boundary in ((INT_MIN, INT_MAX), (INT_MAX, INT_MIN)):
        reports += [(time, 72, boundary, boundary, 1, 0, boundary, boundary)] * 4
    reports += [(90, 73, 60, 1, 2, 1, seg, seg * 5280) for seg in range(52, 57)]
    # Speeding vehicles that travel together, some for the entire trip.
    for vid in range(80, 92):
        minutes = range(40) if vid < 83 else rng.sample(range(14), 7)
        direction = 0 if vid < 86 else 1
        reports += [(60 * m, vid, 95, 2, 2, direction, m, m * 5280) for m in minutes]
    # A long traffic queue, and several vehicles stopped at the same position.
    for i in range(12):
        for step in range(5):
            time = 40 * i + 30 * step
            reports.append((time, 100 + i, 0, 3, 1, 0, 50 - i, 264_000 - 5280 * i))
            reports.append((time * 3, 100 + i % 5, 0, 3, 1, 1, 20, 105_600))
    return reports


def _generate_trip(rng: random.Random, vid: int, time: int) -> list[tuple]:
    """Generate a trip through the control zones, using coarse values so that ties are common."""
    xway, direction = (
        (0, 0) if vid == 0 else (rng.choice([0, 0, 1]), rng.choice([0, 0, 1, 1, 2]))
    )
    sign = (-1 if direction == 1 else 1) * rng.choice([1] * 7 + [-1])
    pos = 5280 * (54 - 5 * sign)
    stop_steps = 0
    reports = []
    while len(reports) < 24 and time <= INT_MAX:
        spd = (
            0
            if stop_steps and rng.random() < 0.8
            else rng.choice([20, 59, 60, 61, 90, 91, 100])
        )
        ramp_lanes = {0: 0, 23: rng.choice([4, 4, 1])}
        lane = ramp_lanes.get(len(reports), rng.choice([1, 2, 3] * 6 + [4, 9]))
        seg = pos // 5280 + rng.choice([0] * 30 + [1, -1])
        reports.append((time, vid, spd, xway, lane, direction, seg, pos))
        stop_steps = max(stop_steps - 1, 0) or rng.choice([0] * 14 + [2, 3, 6])
        pos += 0 if stop_steps else sign * rng.choice([2640, 5280, 5280])
        time += rng.choice(
            [30] * 60 + [0, 1, 31, 31, 32, 44, 45, 60, 120, 121, 150, 151]
        )
    return reports


def _inject_nulls(rng: random.Random, report: tuple) -> tuple:
    return tuple(None if rng.random() < 0.002 else value for value in report)


def _random_finding(rng: random.Random) -> str | None:
    return rng.choice([None, "", " Crash ", "breakdown", "crash\t", "PARKED", "queue"])


def _generate_lines(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    lines = []
    for i, report in enumerate(reports):
        file_index = i * len(FILE_NAMES) // len(reports)
        int_format = rng.choice(["{}"] * 20 + ["{:+}", "{:030}"])
        line = ",".join(map(int_format.format, report)) + rng.choice(
            [""] * 20 + [",", ",,,"]
        )
        if file_index % 2 == 0 and i % 50 == 0:
            lines += [
                (FILE_NAMES[file_index], text)
                for text in rng.sample(CORRUPTED_LINES, 3)
            ]
        if file_index % 2 == 0 or abs(report[1]) <= INT_MAX:
            lines.append((FILE_NAMES[file_index], line))
    return [(3 * i, *line) for i, line in enumerate(lines)]
