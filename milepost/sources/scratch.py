"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources.files import FileSystem, join_path

# Small row groups allow many tasks to read the table in parallel, even if only a few wrote it.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(8 * 2**20)}

_short_lived_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    parent = get_shared_dir(spark)
    return FileSystem(spark, parent).session_folder(parent, "milepost")


@contextmanager
def short_lived_scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Redirect ``materialize`` to a temporary directory in ``parent``, deleted on context exit."""
    with FileSystem(spark, parent).staging_folder(parent) as scratch_dir:
        token = _short_lived_scratch_dir.set(scratch_dir)
        try:
            yield scratch_dir
        finally:
            _short_lived_scratch_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins using the table's actual size.
    """
    path = join_path(
        _short_lived_scratch_dir.get() or create_scratch_dir(df.sparkSession),
        uuid.uuid4().hex,
    )
    df.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
