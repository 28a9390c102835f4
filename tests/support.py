"""Test helpers for building small inputs and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.schema import NUMBERED_REPORT_SCHEMA
from milepost.streaming.feed import TableFeed
from milepost.streaming.job import LiveJob
from tests.awkward_data import TABLE_SCHEMAS


class Report(NamedTuple):
    time: int
    vid: int = 1
    spd: int = 70
    xway: int = 0
    lane: int = 1
    dir: int = 0
    seg: int = 26
    pos: int = 139158

    def line(self) -> str:
        return ",".join(map(str, self))


def parse_track(text: str, **shared: int) -> list[Report]:
    """Parse whitespace-separated ``time`` or ``time:seg`` tokens into reports.

    A token may end with field overrides such as ``{spd=9,dir=1}``.
    """
    reports = []
    for token in text.split():
        time, seg, suffix = re.fullmatch(r"(\d+)(?::(\d+))?({.*}|)", token).groups()
        fields = [("time", time), ("seg", seg), *re.findall(r"(\w+)=(\d+)", suffix)]
        overrides = {name: int(value) for name, value in fields if value}
        reports.append(Report(**{**shared, **overrides}))
    return reports


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the records, using Arrow to avoid starting Python workers."""
    records = list(records)
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [record[i] for record in records] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def make_reports_df(spark: SparkSession, reports: Iterable[Report]) -> DataFrame:
    """Create a reports DataFrame with ``arrival_no`` assigned in input order."""
    return make_df(
        spark,
        ((i, *report) for i, report in enumerate(reports)),
        NUMBERED_REPORT_SCHEMA,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    records = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


class LiveJobHarness:
    """Feed a streaming job one file at a time, stopping and resuming it between files."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        kind: type[LiveJob],
        wait_seconds: int | None = None,
    ):
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.job = kind(
            TableFeed(spark, str(self.inbox)), str(base_dir / "out"), wait_seconds
        )
        self.n_sent = 0

    def deliver(self, reports: list[Report]) -> None:
        records = [
            {"arrival_no": i, **r._asdict()} for i, r in enumerate(reports, self.n_sent)
        ]
        self.n_sent += len(records)
        staging_path = self.inbox / ".incoming"
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS["position_reports"])),
            staging_path,
        )
        staging_path.rename(self.inbox / f"{self.n_sent}.parquet")

    def send(self, reports: list[Report], *columns: str) -> list[tuple]:
        """Write the reports to the source directory, run the job and return its cumulative output."""
        self.deliver(reports)
        query = self.job.start()
        query.awaitTermination()
        self.query = query
        self.state_rows = sum(
            op["numRowsTotal"] for op in query.lastProgress["stateOperators"]
        )
        return rows(self.job.result(), *columns)


def count_rows_read(spark: SparkSession, job_group: str) -> int:
    """Count the rows a job group read from files. A streaming query's job group is its ``runId``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count.

    Row order is ignored.
    """
    connection = connect_duckdb(data_dir)
    connection.register("actual", result_df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def fetch(statement: str) -> list[tuple]:
        return connection.execute(statement).fetchall()

    assert [c[:2] for c in fetch("DESCRIBE actual")] == [
        c[:2] for c in fetch("DESCRIBE expected")
    ]
    actual, expected = (
        Counter(map(repr, fetch(f"FROM {t}"))) for t in ("actual", "expected")
    )
    assert (
        actual == expected
    ), f"extra: {actual - expected}, missing: {expected - actual}"
    return actual.total()
