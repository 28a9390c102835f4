"""Jobs that merge late-arriving device uploads into stored tables.

Reports are keyed by all eight fields. Uploaded reports that already exist are ignored, so every
job here is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import hour_no
from milepost.functions.road import in_zone
from milepost.operators.joins import lookup_join
from milepost.plans.stops import accidents
from milepost.plans.zones import avg_speed_fines
from milepost.schema import (
    ACCIDENT_SCHEMA,
    AVG_SPEED_FINE_SCHEMA,
    REPORT_FIELDS,
    REPORT_SCHEMA,
    TRACK_KEY,
)
from milepost.sources.files import join_path
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.scratch import materialize
from milepost.sources.sinks import rebalance_for_write, write_table

MERGED_TABLE = "merged_reports"
MERGED_SCHEMA = f"{REPORT_SCHEMA}, upload_id BIGINT, hour_no INT"

ALERT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")


def store_live_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Initialize the merged table, partitioned by hour, from the deduplicated live feed."""
    null_upload_id = F.lit(None).cast("long").alias("upload_id")
    deduped_df = (
        reports.select(*REPORT_FIELDS).distinct().select("*", null_upload_id, hour_no())
    )
    return write_table(
        rebalance_for_write(deduped_df, "hour_no"),
        output_dir,
        MERGED_TABLE,
        ["hour_no"],
    )


def merge_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Append uploaded reports that are missing from the merged table and return the updated table.

    Each new report gets the lowest ``upload_id`` it appears in. The merge scans only partitions in
    the uploads' hour range and does not rewrite existing data.
    """
    path = join_path(output_dir, MERGED_TABLE)
    reader = uploads.sparkSession.read.schema(MERGED_SCHEMA)
    incoming_df = materialize(
        uploads.groupBy(*REPORT_FIELDS)
        .agg(F.min("upload_id").alias("upload_id"))
        .select("*", hour_no())
    )
    hour_range = incoming_df.agg(F.min("hour_no"), F.max("hour_no")).first()
    new_df = _find_missing_reports(
        reader.parquet(path).filter(F.col("hour_no").between(*hour_range)), incoming_df
    )
    rebalance_for_write(new_df, "hour_no").write.mode("append").partitionBy(
        "hour_no"
    ).parquet(path)
    return reader.parquet(path).drop("hour_no")


@dataclass(frozen=True)
class StoredResult:
    """A per-track result stored in a keyed table and updated incrementally as uploads arrive."""

    name: str
    schema: str
    key: Sequence[str]
    rule: Callable[[DataFrame], DataFrame]
    # Predicate selecting the reports that can affect the result.
    matters: Callable[[], Column] = lambda: F.lit(True)

    def table(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        """Return the keyed table that stores this result."""
        return KeyedTable(
            spark, join_path(output_dir, self.name), self.schema, self.key
        )

    def store(self, reports: DataFrame, output_dir: str) -> int:
        """Overwrite the table with the result for the live feed and return the new version."""
        return self.table(reports.sparkSession, output_dir).replace(self.rule(reports))

    def restate(self, reports: DataFrame, uploads: DataFrame, output_dir: str) -> int:
        """Insert, update and delete stored rows to match the live feed plus all uploads so far.

        Only tracks with an upload are recomputed, and only changed rows are written. Returns
        the table's new version.
        """
        table = self.table(reports.sparkSession, output_dir)
        incoming_df = materialize(
            uploads.filter(self.matters()).select(*REPORT_FIELDS).distinct()
        )
        affected_tracks = incoming_df.select(*TRACK_KEY).distinct()
        live_df = materialize(
            lookup_join(
                reports.filter(self.matters()), affected_tracks, TRACK_KEY, "semi"
            )
        )
        new_df = materialize(_find_missing_reports(live_df, incoming_df))
        return table.merge(
            self.rule(live_df.unionByName(new_df, allowMissingColumns=True)),
            replacing=lookup_join(table.read(), affected_tracks, TRACK_KEY, "semi"),
        )

    def compare(
        self, spark: SparkSession, output_dir: str, column: str, **versions: int
    ) -> DataFrame:
        """Full outer join two table versions on the key, returning ``column`` from each."""
        table = self.table(spark, output_dir)
        old_df, new_df = (
            table.read(version).select(*self.key, F.col(column).alias(name))
            for name, version in versions.items()
        )
        return old_df.join(new_df, list(self.key), "full")


def counted_alerts(reports: DataFrame) -> DataFrame:
    """Count each distinct alert as ``n_alerts``, since duplicate reports raise identical alerts."""
    return (
        accidents(reports).groupBy(*ALERT_COLUMNS).agg(F.count("*").alias("n_alerts"))
    )


STORED_FINES = StoredResult(
    "avg_speed_fines",
    AVG_SPEED_FINE_SCHEMA,
    (*TRACK_KEY, "time1", "time2"),
    avg_speed_fines,
    in_zone,
)
STORED_ALERTS = StoredResult(
    "accidents", f"{ACCIDENT_SCHEMA}, n_alerts BIGINT", ALERT_COLUMNS, counted_alerts
)


def _find_missing_reports(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the reports in the deduplicated ``incoming_df`` that are not in ``existing_df``.

    Semi-joining ``existing_df`` first avoids shuffling it when ``incoming_df`` is small.
    """
    matched_df = lookup_join(
        existing_df, incoming_df.select(*REPORT_FIELDS), REPORT_FIELDS, "semi"
    )
    return incoming_df.join(
        matched_df.select(*REPORT_FIELDS).distinct(), list(REPORT_FIELDS), "anti"
    )
