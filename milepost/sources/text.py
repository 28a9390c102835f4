"""Read raw feed files and parse their lines into reports, in batch or streaming mode."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from milepost.functions.lines import OK, malformed_reason, parse_line_fields
from milepost.operators.joins import lookup_join
from milepost.schema import REPORT_FIELDS
from milepost.sources.scratch import materialize

# Read recursively and include files of any age; by default, streams skip files older than a week.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_FILE_BLOCK_KEY = ("file_path", "file_block_start")


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the text files at ``path`` recursively, returning each ``line`` and its ``file_name``.

    A feed file may also be a ``file_name=<name>`` directory of parts; see ``write_feed_files``.
    A leading byte-order mark is treated as part of the encoding and excluded from the first line.
    """
    lines = with_partition_value(
        reader.options(**ALL_FILES_OPTIONS).text(str(path)), "file_name"
    )
    file_name = F.coalesce("file_name", _percent_decode(F.col("_metadata.file_name")))
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def with_partition_value(df: DataFrame, col_name: str) -> DataFrame:
    """Add a column from each row's ``<col_name>=<value>`` parent directory, or null if no match."""
    dir_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # The value is percent-encoded twice: once in the directory name and again in its URI.
    encoded = F.substring("_folder", len(col_name) + 2, F.length("_folder"))
    decoded = F.when(
        F.col("_folder").contains("%"), _percent_decode(_percent_decode(encoded))
    ).otherwise(encoded)
    return (
        df.withColumn("_folder", dir_name)
        .withColumn(
            col_name, F.when(F.col("_folder").startswith(f"{col_name}="), decoded)
        )
        .drop("_folder")
    )


def write_feed_files(lines: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Write stored lines as feed files to a new directory, partitioned by ``partition_by``.

    Each feed file becomes a directory of part files, so multiple tasks can write a large one.
    """
    partition_cols = [*partition_by, "file_name"]
    lines.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
        output_dir
    )


def parse_lines(lines: DataFrame, skip_malformed: bool = False) -> DataFrame:
    """Replace ``line`` with its eight fields. Malformed lines fail the job unless skipped."""
    if skip_malformed:
        return _with_parsed_fields(lines, None).filter(F.isnotnull("time")).drop("line")
    message = F.concat(
        F.lit("malformed report, "),
        malformed_reason(F.col("line")),
        F.lit(": "),
        "line",
    )
    return _with_parsed_fields(lines, F.raise_error(message)).drop("line")


def scan_reports(
    reader: DataFrameReader | DataStreamReader, path: str, skip_malformed: bool = False
) -> DataFrame:
    """Read reports from text files, with the file block metadata for ``number_in_line_order``."""
    lines = scan_lines(reader, path).select(
        "line", *(f"_metadata.{field}" for field in _FILE_BLOCK_KEY)
    )
    return parse_lines(lines, skip_malformed)


def number_in_line_order(scanned_reports: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive ``arrival_no`` values from ``start``, ordered by file path and line.

    The text is parsed once into a scratch table. Each task numbers the rows of the blocks it reads,
    and per-block offsets then turn those numbers into a global sequence.
    """
    reports = materialize(
        scanned_reports.withColumn("arrival_no", F.monotonically_increasing_id())
    )
    block_start_no = (
        start
        + F.sum(F.count("*")).over(Window.orderBy(*_FILE_BLOCK_KEY))
        - F.count("*")
    )
    offsets = reports.groupBy(*_FILE_BLOCK_KEY).agg(
        (block_start_no - F.min("arrival_no")).alias("shift")
    )
    return lookup_join(reports, materialize(offsets), _FILE_BLOCK_KEY).select(
        (F.col("arrival_no") + F.col("shift")).alias("arrival_no"), *REPORT_FIELDS
    )


def read_numbered_reports(
    spark: SparkSession, path: str, skip_malformed: bool = False, in_order: bool = True
) -> DataFrame:
    """Parse the files once and add a unique ``arrival_no``, in line order if ``in_order``."""
    scanned_reports = scan_reports(spark.read, path, skip_malformed)
    if in_order:
        return number_in_line_order(scanned_reports)
    numbered_reports = scanned_reports.withColumn(
        "arrival_no", F.monotonically_increasing_id()
    )
    return materialize(numbered_reports.drop(*_FILE_BLOCK_KEY))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the eight parsed fields, which are null unless the status is ``ok``."""
    status = F.when(F.isnotnull("time"), OK).otherwise(malformed_reason(F.col("line")))
    return _with_parsed_fields(lines, None).withColumn("status", status)


def malformed(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the reason in ``status``."""
    return validated_lines.filter(F.isnull("time")).drop(*REPORT_FIELDS)


def select_valid_reports(validated_lines: DataFrame) -> DataFrame:
    """Return the parsed reports from the lines that passed validation."""
    return validated_lines.filter(F.isnotnull("time")).drop("line", "status")


def _with_parsed_fields(lines: DataFrame, if_malformed: Column | None) -> DataFrame:
    """Add the report fields, parsing each line exactly once.

    The ``inline`` generator blocks predicate pushdown. Without it, downstream filters would repeat
    the parsing for each field, or drop a malformed line before it is detected.
    """
    is_valid = reduce(
        and_, (F.isnotnull(f"_fields.{field}") for field in REPORT_FIELDS)
    )
    fields = F.when(is_valid, F.col("_fields")).otherwise(if_malformed)
    return lines.withColumn("_fields", parse_line_fields(F.col("line"))).select(
        *lines.columns, F.inline(F.array(fields))
    )


def _percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded string, preserving plus signs."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
