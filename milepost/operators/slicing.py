"""Mitigate data skew by splitting hot keys into slices, so no task receives an entire hot key.

A window sends all rows of a key to one task, and a factory id shared by many devices can account
for a third of the feed. Fixed time buckets do not help: more traffic means more rows per second,
not more seconds. Split points are therefore derived from the data, as in range partitioning. A
bounded sample identifies the hot keys, and a new slice starts every few sampled rows of such a key.
Other keys are not split. The sample only affects how work is distributed, never the result.

Key and order columns must be integers. The input is evaluated twice: eagerly for the sample, when a
function here is called, and again for the result. It must be deterministic, and an input that is
expensive to compute should be materialized first.
"""

import json
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from milepost.functions.numbers import wide
from milepost.operators.ranking import top_n_per_group
from milepost.session import get_shuffle_partitions

SLICE = "_slice"
_POINT = "_point"
_RANK = "_rank"

# Sampled rows per slice and the maximum sampling fraction. Together they ensure that keys with
# fewer than a few thousand rows are not split.
POINTS_PER_SLICE = 32
MAX_SAMPLED_SHARE = 0.01
# Slices are hash-partitioned, so they must be smaller than a shuffle partition to spread evenly.
SLICES_PER_PARTITION = 8
# Caps the sample at about a million rows, regardless of input and cluster size.
MAX_SAMPLE_BUCKETS = 4096

Point = tuple[int, ...]


class SlicedFrame(NamedTuple):
    """A DataFrame with a ``SLICE`` column, and an ordered window partitioned by key and slice."""

    rows: DataFrame
    window: WindowSpec
    # False for overlap rows replicated from an adjacent slice.
    is_own: Column
    key: Sequence[str]
    # Split points: slice n starts at the n-th one. Empty if no key was split.
    cuts: Sequence[Point]

    def is_hot(self) -> Column:
        """Return a predicate matching all rows of split keys, with few false positives."""
        return _has_key_of(self.cuts, self.key)

    def later_slices(self) -> DataFrame:
        """Return the key and ``SLICE`` of every slice except the first of each key."""
        names = [*self.key, SLICE]
        slice_keys = [
            (*cut[: len(self.key)], slice_id)
            for slice_id, cut in enumerate(self.cuts, 1)
        ]
        array_type = ArrayType(self.rows.select(*names).schema)
        slices = _array_literal(
            [dict(zip(names, values, strict=True)) for values in slice_keys], array_type
        )
        return self.rows.sparkSession.range(1, numPartitions=1).select(F.inline(slices))


def draw_sample(rows: DataFrame) -> DataFrame:
    """Collect a bounded sample into the session, for reuse by operators slicing the same rows."""
    return rows.sparkSession.createDataFrame(_drawn(rows).toArrow(), rows.schema)


def slice_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    before: int = 0,
    after: int = 0,
    sample: DataFrame | None = None,
    partitions: int | None = None,
) -> SlicedFrame:
    """Split every hot key into slices of rows that are consecutive in ``order``.

    Each slice also gets copies of at least ``before`` preceding and ``after`` following rows, so a
    window within those offsets gives the same result as over the whole group. The overlap extends
    to the ``before``-th and ``after``-th sampled row, which guarantees that it is wide enough
    without another pass over the data.

    Ties in ``order`` are broken by a hash of all columns, so even a large number of duplicate
    reports that differ only in their arrival numbers can be split.

    Pass a ``sample`` of the same rows, from ``draw_sample``, to skip the sampling pass.
    If ``partitions`` is set, the slices are repartitioned into exactly that many for the window.
    """
    if invalid_cols := {*key, *order} - _integer_columns(rows):
        raise TypeError(
            f"key and order must be integer columns, unlike {sorted(invalid_cols)}"
        )
    point = F.array(*key, *order, F.xxhash64(*rows.columns))
    bounds = _compute_slice_bounds(
        _collect_sample_points(rows, point, sample, partitions), len(key), before, after
    )
    cuts = bounds[1::3]
    window = Window.partitionBy(*key, SLICE).orderBy(*order)

    def repartition_slices(sliced: DataFrame) -> DataFrame:
        return sliced.repartition(partitions, *key, SLICE) if partitions else sliced

    if not cuts:
        unsliced = rows.repartition(partitions, *key) if partitions else rows
        return SlicedFrame(
            unsliced.withColumn(SLICE, F.lit(0)), window, F.lit(True), key, cuts
        )

    with_points = rows.withColumn(_POINT, F.when(_has_key_of(cuts, key), point))
    if not (before or after):
        sliced = _with_rank(with_points, cuts).withColumnRenamed(_RANK, SLICE)
        return SlicedFrame(repartition_slices(sliced), window, F.lit(True), key, cuts)

    # Each split point has three bounds, so a rank that is not a multiple of three is in an overlap.
    lower, owner, upper = (
        F.expr(f"int(({_RANK} + {shift}) div 3)") for shift in range(3)
    )
    slice_ids = F.when(lower == upper, F.array(owner)).otherwise(F.array(lower, upper))
    sliced = _with_rank(with_points, bounds).withColumn(SLICE, F.explode(slice_ids))
    return SlicedFrame(
        repartition_slices(sliced),
        window.orderBy(*order, _RANK),
        F.col(SLICE) == owner,
        key,
        cuts,
    )


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``rows`` and replicate their ``lookup`` rows for each salt value.

    Joining or grouping the two results on ``key`` and ``SLICE`` matches every row with every lookup
    row of its key exactly once. For this function, the key columns may be of any type.
    """
    # Equal integers must have the same hash on both sides, regardless of their width.
    integer_cols = _integer_columns(rows)
    key_hash = F.xxhash64(
        *(wide(name) if name in integer_cols else name for name in key)
    )
    key_counts = Counter(
        point[0] for point in _collect_sample_points(rows, F.array(key_hash))
    )
    salt_counts = {
        k: n // POINTS_PER_SLICE + 1
        for k, n in key_counts.items()
        if n > POINTS_PER_SLICE
    }
    if not salt_counts:
        return rows.withColumn(SLICE, F.lit(0)), lookup.withColumn(SLICE, F.lit(0))

    slices_by_key = F.map_from_arrays(
        _array_literal(list(salt_counts), "array<bigint>"),
        _array_literal(list(salt_counts.values()), "array<bigint>"),
    )
    n_slices = F.when(
        key_hash.isin(list(salt_counts)), slices_by_key[key_hash]
    ).otherwise(1)
    return (
        rows.withColumn(SLICE, F.pmod(F.xxhash64(*rows.columns), n_slices)),
        lookup.withColumn(SLICE, F.explode(F.sequence(F.lit(0), n_slices - 1))),
    )


def _integer_columns(rows: DataFrame) -> set[str]:
    return {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }


def _collect_sample_points(
    rows: DataFrame,
    point: Column,
    sample: DataFrame | None = None,
    partitions: int | None = None,
) -> list[Point]:
    """Collect and sort the sample's points, sampling ``rows`` if no ``sample`` is given."""
    sampled = (
        _drawn(rows, point, partitions) if sample is None else sample.select(point)
    )
    return sorted(
        tuple(values) for (values,) in sampled.collect() if None not in values
    )


def _drawn(
    rows: DataFrame, columns: Column | str = "*", partitions: int | None = None
) -> DataFrame:
    """Take a bounded uniform sample in one pass, without knowing the row count.

    Rows are assigned to random buckets, and up to a fixed number is sampled from each.
    """
    n_buckets = min(
        partitions or get_shuffle_partitions(rows.sparkSession), MAX_SAMPLE_BUCKETS
    )
    random_cols = {"_urn": F.floor(F.rand(2) * n_buckets), "_ticket": F.rand(3)}
    bucketed = (
        rows.sample(MAX_SAMPLED_SHARE, seed=1).select(columns).withColumns(random_cols)
    )
    rows_per_bucket = SLICES_PER_PARTITION * POINTS_PER_SLICE
    return top_n_per_group(
        bucketed, ["_urn"], ["_ticket"], rows_per_bucket, "_draw"
    ).drop(*random_cols, "_draw")


def _compute_slice_bounds(
    sample: list[Point], key_size: int, before: int, after: int
) -> list[Point]:
    """Return a flat list with three bounds per split: overlap start, split point, overlap end."""
    step = max(POINTS_PER_SLICE, 2 * (before + after))
    bounds = []
    for _, group in groupby(dict.fromkeys(sample), lambda point: point[:key_size]):
        points = list(group)
        for split_idx in range(step, len(points) - after, step):
            bounds += [
                points[split_idx - before],
                points[split_idx],
                points[split_idx + after],
            ]
    return bounds


def _has_key_of(points: Sequence[Point], key: Sequence[str]) -> Column:
    """Return a predicate that each key column, tested independently, matches one of the points."""
    conditions = (
        F.col(name).isin({point[i] for point in points}) for i, name in enumerate(key)
    )
    return reduce(and_, conditions, F.lit(True))


def _with_rank(rows: DataFrame, bounds: Sequence[Point]) -> DataFrame:
    """Replace each row's point with the number of bounds less than or equal to it.

    Uses a binary search with one projection per level, so that it stays within Spark codegen.
    """
    rank = "0"
    for level in reversed(range(len(bounds).bit_length())):
        pivots = json.dumps(bounds[2**level - 1 :: 2 ** (level + 1)])
        pivot = f"get(from_json('{pivots}', 'array<array<bigint>>'), {rank})"
        rows = rows.withColumn(
            _RANK, F.expr(f"2 * {rank} + if({pivot} <= {_POINT}, 1, 0)")
        )
        rank = _RANK
    return rows.drop(_POINT)


def _array_literal(values: Sequence, data_type: ArrayType | str) -> Column:
    """Build an array literal, passed to Spark in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
