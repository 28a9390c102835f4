"""Full, per-file and incremental loads of raw feed lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import hour_no, wide
from milepost.operators.joins import lookup_join
from milepost.schema import REPORT_FIELDS
from milepost.sources.files import FileSystem, join_path
from milepost.sources.scratch import materialize, short_lived_scratch
from milepost.sources.sinks import overwrite_partitions, write_table
from milepost.sources.text import (
    validate_lines,
    malformed,
    parse_lines,
    scan_lines,
    select_valid_reports,
)

REPORTS, QUARANTINE = "reports", "quarantine"

_REPORT_FIELDS_DDL = ", ".join(f"{name} INT" for name in REPORT_FIELDS)
HOURLY_REPORTS_SCHEMA = (
    f"file_name STRING, {_REPORT_FIELDS_DDL}, hour_no INT, load_no BIGINT"
)


def with_event_ms(reports: DataFrame) -> DataFrame:
    """Add the event time in milliseconds as a long, since it overflows 32 bits after 25 days."""
    return reports.withColumn("event_ms", wide("time") * 1000)


def load_lines(
    lines: DataFrame, output_dir: str, skip_malformed: bool = False
) -> DataFrame:
    """Overwrite the typed report table with the parsed lines and return the written table.

    All lines are parsed before writing, so a parse failure leaves the existing table unchanged.
    """
    reports = with_event_ms(parse_lines(lines, skip_malformed))
    return write_table(
        reports if skip_malformed else materialize(reports), output_dir, REPORTS
    )


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write malformed lines and their error reasons to the quarantine table and return it."""
    return write_table(malformed(validate_lines(lines)), output_dir, QUARANTINE)


def load_clean_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load only files with no malformed lines and return one audit row per input file."""
    is_malformed = F.isnull("time")
    audit_df = materialize(
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_malformed).alias("n_bad"),
            F.min(F.when(is_malformed, F.col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("accepted", F.col("n_bad") == 0)
    )
    clean_files = audit_df.filter("accepted").select("file_name")
    accepted_lines = lookup_join(lines, clean_files, ["file_name"], "semi")
    loaded_counts = (
        write_table(
            parse_lines(accepted_lines, skip_malformed=True), output_dir, REPORTS
        )
        .groupBy("file_name")
        .agg(F.count("*").alias("n_loaded"))
    )
    return audit_df.join(loaded_counts, "file_name", "left").fillna(0, ["n_loaded"])


def load_new_files(spark: SparkSession, inbox: str, output_dir: str) -> None:
    """Append each new file in ``inbox`` exactly once to a table partitioned by hour.

    Malformed lines are quarantined. The stream checkpoint tracks the files in each micro-batch,
    and each batch writes to its own partitions. After an interruption, the next run replays the
    batch with the same files and overwrites any partial output.
    """
    table_path = join_path(output_dir, REPORTS)
    quarantine_path = join_path(output_dir, QUARANTINE)

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(lines).withColumn("load_no", F.lit(batch_id))
        malformed_line = F.when(F.isnull("time"), F.col("line"))
        with short_lived_scratch(spark, output_dir):
            validated_df = materialize(validated_df.withColumn("line", malformed_line))
            reports = select_valid_reports(validated_df).select("*", hour_no())
            overwrite_partitions(reports, table_path, "hour_no", "load_no")
            overwrite_partitions(malformed(validated_df), quarantine_path, "load_no")

    FileSystem(spark, table_path).make_folder(table_path)
    (
        scan_lines(spark.readStream, inbox)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", join_path(output_dir, "_checkpoints", REPORTS))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_hourly_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report table written by ``load_new_files``."""
    return spark.read.schema(HOURLY_REPORTS_SCHEMA).parquet(
        join_path(output_dir, REPORTS)
    )


def summarize_hourly_table(table: DataFrame) -> DataFrame:
    """Return the report count, time range and sum of speeds per file and hour."""
    return table.groupBy("file_name", "hour_no").agg(
        F.count("*").alias("n_reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("spd").alias("spd_sum"),
    )
