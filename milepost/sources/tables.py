"""Loaders for input tables, each stored as a Parquet file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.schema import REPORT_FIELDS
from milepost.sources.files import join_path


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table without any transformations."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def drop_incomplete_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null in any of the eight fields, since no rule can be applied to them."""
    return reports.filter(
        " AND ".join(f"{field} IS NOT NULL" for field in REPORT_FIELDS)
    )


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete reports from the live feed, including duplicates."""
    return drop_incomplete_reports(load_table(spark, data_dir, "position_reports"))


def load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete late-arriving reports that devices buffered before uploading."""
    return drop_incomplete_reports(load_table(spark, data_dir, "late_reports"))
