"""Jobs that export stored reports or partition them by validation result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.plans.quality import field_violations, is_invalid
from milepost.schema import REPORT_FIELDS
from milepost.sources.files import join_path
from milepost.sources.sinks import rebalance_for_write, write_csv, write_table
from milepost.sources.text import with_partition_value

EXPORT, SCREENED = "export", "screened"


def export_feed(reports: DataFrame, output_dir: str) -> DataFrame:
    """Export reports in the raw feed format, with one ``highway=<xway>`` partition per highway.

    Returns each ``line`` read back from the export, with the ``xway`` of its partition.
    """
    export_df = reports.select(*REPORT_FIELDS, F.col("xway").alias("highway"))
    write_csv(
        rebalance_for_write(export_df, "highway"), output_dir, EXPORT, ["highway"]
    )
    lines = reports.sparkSession.read.text(join_path(output_dir, EXPORT))
    return with_partition_value(lines, "highway").select(
        F.col("highway").cast("int").alias("xway"), F.col("value").alias("line")
    )


def validate_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write reports to ``verdict=clean`` and ``verdict=faulty`` partitions in one pass.

    Rows with nulls are included. Returns the field violations of the written faulty reports.
    """
    validated_df = reports.withColumn(
        "verdict", F.when(is_invalid(), "faulty").otherwise("clean")
    )
    written_df = write_table(validated_df, output_dir, SCREENED, ["verdict"])
    return field_violations(written_df.filter(F.col("verdict") == "faulty"))
