"""Retention job that deletes expired reports unless they are evidence for a fine or an alert."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import hour_no
from milepost.functions.road import in_zone, is_speeding
from milepost.operators.joins import lookup_join, with_totals_as_of
from milepost.operators.measures import max_measure
from milepost.plans.stops import with_in_stop
from milepost.plans.zones import build_passes
from milepost.schema import TRACK_KEY
from milepost.sources.files import FileSystem, join_path
from milepost.sources.scratch import materialize, get_shared_dir, short_lived_scratch
from milepost.sources.sinks import (
    rebalance_for_write,
    overwrite_partitions,
    write_table,
)
from milepost.sources.tables import drop_incomplete_reports, empty_dataframe


def store_by_hour(reports: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the reports to a table partitioned by ``hour_no`` and return the written table."""
    hourly_df = rebalance_for_write(reports.select("*", hour_no()), "hour_no")
    return write_table(hourly_df, output_dir, name, ["hour_no"])


def get_evidence_before_cutoff(reports: DataFrame, cutoff: int) -> DataFrame:
    """Return reports before the cutoff that show speeding or belong to a fined pass or a stop."""
    reports = drop_incomplete_reports(reports)
    is_direct_evidence = is_speeding() | F.col("in_stop")
    candidates = with_in_stop(reports).filter(
        (F.col("time") < cutoff) & (is_direct_evidence | in_zone())
    )
    fined_passes = (
        build_passes(reports)
        .filter("fined")
        .select(*TRACK_KEY, F.expr("start_time AS time"), "end_time")
    )
    measures = {"fined_until": max_measure("end_time")}
    return (
        with_totals_as_of(
            materialize(candidates), materialize(fined_passes), TRACK_KEY, measures
        )
        .filter(is_direct_evidence | (F.col("time") <= F.col("fined_until")))
        .select(reports.columns)
    )


def purge(spark: SparkSession, table: str, cutoff: int) -> None:
    """Delete reports before the cutoff, retaining evidence and rows with a null time.

    The table must be partitioned by integer columns, as written by ``store_by_hour`` and
    ``load_new_files``, and must have no concurrent writers. Only partitions with deletions are
    rewritten. Their retained rows are first staged in a write-ahead journal in the table directory,
    so the next run can finish an interrupted purge without evaluating a partially purged table.
    """
    journal = _Journal(spark, table)
    journal.apply()
    if not (partition_cols := _get_partition_columns(spark, table)):
        return
    reports = spark.read.parquet(table)
    is_expired = (F.col("time") < cutoff).eqNullSafe(True)
    with short_lived_scratch(spark, get_shared_dir(spark)):
        evidence_df = materialize(get_evidence_before_cutoff(reports, cutoff))
        expired_counts, evidence_counts = (
            df.groupBy(*partition_cols).count()
            for df in (reports.filter(is_expired), evidence_df)
        )
        affected_partitions = materialize(
            expired_counts.subtract(evidence_counts).select(*partition_cols)
        )
        if not affected_partitions.isEmpty():
            retained_df = lookup_join(
                reports.filter(~is_expired).union(evidence_df),
                affected_partitions,
                partition_cols,
                "semi",
            )
            journal.record(
                retained_df, partition_cols, _get_partition_paths(affected_partitions)
            )
            journal.apply()


class _Journal:
    """Write-ahead journal of partition overwrites, committed when its plan file is written."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._files = FileSystem(spark, table)
        self._folder = join_path(table, "_purge")
        self._plan = join_path(self._folder, "plan.json")

    def record(
        self, rows: DataFrame, levels: Sequence[str], partition_paths: set[str]
    ) -> None:
        """Stage ``rows`` and commit a plan to overwrite ``partition_paths`` with them."""
        staged_df = write_table(rows, self._folder, "rows")
        emptied_paths = sorted(
            partition_paths - _get_partition_paths(staged_df.select(*levels))
        )
        self._files.replace_text(
            self._plan, json.dumps({"levels": levels, "emptied": emptied_paths})
        )

    def apply(self) -> None:
        """Apply the pending plan, if any. Safe to retry after a failure at any step."""
        plan = self._files.exists(self._plan) and json.loads(
            self._files.read_text(self._plan)
        )
        if not plan:
            return
        staged_df = self._spark.read.parquet(join_path(self._folder, "rows"))
        empty_df = empty_dataframe(self._spark, staged_df.drop(*plan["levels"]).schema)
        overwrite_partitions(staged_df, self._table, *plan["levels"])
        for partition_path in plan["emptied"]:
            write_table(empty_df, self._table, partition_path)
        self._files.replace_text(self._plan, json.dumps(None))
        write_table(empty_df, self._folder, "rows")


def _get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition columns, or an empty list if it has no files.

    Relies on Spark appending discovered partition columns to any user-supplied schema.
    """
    df = spark.read.schema("time INT").parquet(table)
    partition_dtypes = df.drop("time").dtypes
    if (df.inputFiles() and not partition_dtypes) or any(
        dtype == "string" for _, dtype in partition_dtypes
    ):
        raise ValueError(f"{table} is not partitioned by integer columns")
    return [name for name, dtype in partition_dtypes if dtype != "void"]


def _get_partition_paths(partitions: DataFrame) -> set[str]:
    partition_specs = (row.asDict() for row in partitions.distinct().collect())
    return {
        "/".join(f"{name}={value}" for name, value in spec.items())
        for spec in partition_specs
    }
