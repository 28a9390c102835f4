"""Tests for purge retention rules, failure recovery and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.cli import main
from milepost.jobs import loading, retention
from tests.support import Report, make_reports_df, rows, parse_track

CUTOFF = 9000


def moving_track(spec: str, **shared_fields: int) -> list[Report]:
    return [
        report._replace(pos=report.time)
        for report in parse_track(spec, **shared_fields)
    ]


RETAINED_REPORTS = [
    *moving_track("5", vid=1, spd=91),
    *moving_track("0:52 30:53 60:54 90:55 120:56", vid=2, spd=60),
    *parse_track("8910 8940 8970 9000", vid=3),
    *moving_track("9000 20000", vid=4),
]
PURGED_REPORTS = [
    *moving_track("6", vid=1, spd=90),
    *moving_track("45:10 152:56", vid=2),
    *moving_track("4000 8999", vid=4),
    # Once the report at pos=9 is purged, the remaining four would be detected as a stop.
    *parse_track("10 20 4000{pos=9} 8000 8030", vid=5),
]


def read_reports_from_all_files(table_dir: Path) -> list[Report]:
    tables = (
        pq.ParquetFile(file).read(Report._fields)
        for file in table_dir.rglob("*.parquet")
    )
    return sorted(Report(**row) for table in tables for row in table.to_pylist())


@pytest.fixture
def table(spark, tmp_path) -> Path:
    retention.store_by_hour(
        make_reports_df(spark, RETAINED_REPORTS + PURGED_REPORTS),
        str(tmp_path),
        "table",
    )
    return tmp_path / "table"


def test_purge_retains_only_evidence_before_cutoff_and_is_idempotent(table):
    unexpired_files = set(table.glob("hour_no=5/*"))
    main(["purge", str(table), str(CUTOFF)])
    assert read_reports_from_all_files(table) == sorted(RETAINED_REPORTS)
    files = set(table.rglob("*"))
    main(["purge", str(table), str(CUTOFF)])
    assert unexpired_files < files == set(table.rglob("*"))


@pytest.mark.parametrize("failing_write", [0, 1, 2])
def test_interrupted_purge_completes_on_retry(spark, table, monkeypatch, failing_write):
    writers = iter([retention.write_table] * failing_write + [lambda *_: 1 / 0])
    with monkeypatch.context() as patched:
        patched.setattr(retention, "write_table", lambda *args: next(writers)(*args))
        with pytest.raises(ZeroDivisionError):
            retention.purge(spark, str(table), CUTOFF)
    retention.purge(spark, str(table), CUTOFF)
    assert rows(spark.read.parquet(str(table)), *Report._fields) == sorted(
        RETAINED_REPORTS
    )
    assert not set(PURGED_REPORTS) & set(read_reports_from_all_files(table))


def test_purge_can_empty_a_loaded_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "feed.csv").write_text(
        "\n".join(map(Report.line, PURGED_REPORTS))
    )
    loading.load_new_files(spark, str(tmp_path / "inbox"), str(tmp_path))
    for _ in range(2):
        retention.purge(spark, str(tmp_path / "reports"), CUTOFF)
        assert loading.read_hourly_table(spark, str(tmp_path)).isEmpty()


def test_purge_rejects_unpartitioned_table(spark, tmp_path):
    make_reports_df(spark, PURGED_REPORTS).write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not partitioned"):
        retention.purge(spark, str(tmp_path / "flat"), CUTOFF)
