"""Writers for named outputs in an output directory. A rerun overwrites only the named output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.files import FileSystem, join_path


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a Parquet table and read them back."""
    return _replace(rows, join_path(output_dir, name), "parquet", partition_by)


def write_csv(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows in parallel to a directory of headerless CSV files and read them back."""
    return _replace(rows, join_path(output_dir, name), "csv", partition_by)


def write_csv_file(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the rows to a single headerless CSV file, even if empty, and read them back.

    Part files are written in parallel and then concatenated, with no guaranteed row order. The
    target is replaced atomically, so readers see the previous file until the new one is complete.
    """
    spark = rows.sparkSession
    target = join_path(output_dir, name)
    fs = FileSystem(spark, output_dir)
    with fs.staging_folder(output_dir) as staging_dir:
        parts_dir = join_path(staging_dir, "parts")
        rows.write.csv(parts_dir, compression="none")
        fs.publish(_concat_part_files(spark, fs, parts_dir, staging_dir), target)
    return spark.read.schema(rows.schema).csv(target)


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance the rows to avoid small files and split large table partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def overwrite_partitions(rows: DataFrame, table_dir: str, *partition_by: str) -> None:
    """Dynamically overwrite only the Parquet table partitions present in ``rows``."""
    writer = rebalance_for_write(rows, *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_dir
    )


def _replace(
    rows: DataFrame, path: str, layout: str, partition_by: Sequence[str]
) -> DataFrame:
    writer = rows.write.format(layout).mode("overwrite").partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").save(path)
    return (
        rows.sparkSession.read.format(layout)
        .schema(rows.schema)
        .load(path)
        .select(rows.columns)
    )


def _concat_part_files(
    spark: SparkSession, fs: FileSystem, parts_dir: str, staging_dir: str
) -> str:
    """Concatenate the part files into a single file and return its path.

    Native concat, as on HDFS, copies no data. If the file system does not support it, fall back to
    copying the lines in a single task.
    """
    if fs.can_concatenate(parts_dir):
        merged_path = join_path(parts_dir, "whole")
        fs.concatenate(
            [path for path, size in _parts(fs, parts_dir) if size], merged_path
        )
        return merged_path
    coalesced_dir = join_path(staging_dir, "copy")
    spark.read.text(parts_dir).coalesce(1).write.text(coalesced_dir, compression="none")
    return _parts(fs, coalesced_dir)[0][0]


def _parts(fs: FileSystem, directory: str) -> list[tuple[str, int]]:
    entries = sorted(fs.sizes(directory).items())
    return [
        (join_path(directory, name), size)
        for name, size in entries
        if name.startswith("part-")
    ]
