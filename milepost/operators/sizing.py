"""Size shuffles by row count, so that more input produces more tasks rather than larger ones.

Adaptive query execution coalesces partitions by compressed size and never adds any. Reports
compress so well that a coalesced partition grows many times over when sorted, copied or aggregated.
"""

from math import ceil

from pyspark.sql import SparkSession

from milepost.session import get_shuffle_partitions

# With a dozen numeric columns, this many rows use tens of megabytes in a sort or a hash table.
ROWS_PER_TASK = 500_000


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count large enough for ``n_rows`` narrow rows and to keep cores busy."""
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, ceil(n_rows / ROWS_PER_TASK))
