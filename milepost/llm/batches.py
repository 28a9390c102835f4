"""Helpers for processing rows with Arrow and NumPy in batches that fit in task memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tokenizing and scoring a text uses tens of times its size in memory.
CHUNK_BYTES = 4 * 2**20
# Smaller chunk size for operations that do not benefit from large batches.
SMALL_CHUNK_BYTES = 2**20

ProbeFunction = Callable[
    [pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]
Transform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each within ``max_bytes`` excluding its first text."""
    return find_runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )


def find_runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    boundaries = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *boundaries.tolist(), len(columns[0])])
    ]


def make_text_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = SMALL_CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on chunks sized by its first (text) argument."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_bytes(columns[0], max_bytes)
        results = [function(*(column[chunk] for column in columns)) for chunk in chunks]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)


def with_memory_release(transform: Transform) -> Transform:
    """Wrap a partition transform to release unused memory to the OS when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    return wrapper


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists. ``parent_indices`` gives each value's list and must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def probe_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_fn: ProbeFunction,
    schema: StructType | str,
    n_partitions: int,
) -> DataFrame:
    """Call ``probe_fn(build_batch, probe_batches)`` for every ``block`` with probe-side rows.

    Unlike a cogroup, this holds only a block's build side in memory. The probe side is streamed in
    batches, so it can be arbitrarily large.
    """
    build_cols = build_df.columns
    probe_cols = probe_df.columns
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(build_df.schema))

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_block, build_batch = None, None
        for (block, is_probe), group in groupby(
            _split_by_block_and_side(batches), itemgetter(0)
        ):
            if not is_probe:
                build_block = block
                build_batch = pa.concat_batches(
                    [batch.select(build_cols) for _, batch in group]
                )
            else:
                probe_batches = (batch.select(probe_cols) for _, batch in group)
                yield from probe_fn(
                    build_batch if block == build_block else empty_batch, probe_batches
                )

    return (
        build_df.withColumn("is_visitor", F.lit(0))
        .unionByName(
            probe_df.withColumn("is_visitor", F.lit(1)), allowMissingColumns=True
        )
        .repartition(n_partitions, "block")
        .sortWithinPartitions("block", "is_visitor")
        .mapInArrow(probe_partition, schema)
    )


def _release_memory() -> None:
    """Release freed memory to the OS, since allocators in reused workers would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _split_by_block_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        sides = batch["is_visitor"].to_numpy()
        for run in find_runs(blocks, sides):
            yield (blocks[run.start], sides[run.start]), batch[run]
