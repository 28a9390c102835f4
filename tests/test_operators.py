"""Test the skew-resistant operators against plain Python and check hot-key distribution."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from milepost.operators import graphs, joins
from milepost.operators.copies import drop_local_duplicates
from milepost.operators.graphs import connected_components, find_forest_roots
from milepost.operators.joins import (
    lookup_join,
    with_totals_in_period,
    with_totals_as_of,
)
from milepost.operators.measures import count, total
from milepost.operators.sequences import (
    last_in_run,
    first_in_run,
    aggregate_runs,
    following,
    previous,
    with_neighbours,
    with_running_aggregates,
)
from milepost.operators.slicing import SLICE, salt_hot_keys, slice_groups
from milepost.operators.spans import sessionize
from tests.support import rows, make_df

SCHEMA = "key INT, time INT, value INT"


@pytest.fixture(params=[(30, 0.2), (120, 0.8), (200, 0.95), (200, 1.0)], ids=str)
def records(request, as_if_large) -> list[tuple[int, int, int]]:
    """Generate rows for one hot key and a few small ones, with increasing times and runs of equal values."""
    hot_key_size, repeat_probability = request.param
    rng = random.Random(hot_key_size)
    records = []
    for key, length in enumerate([hot_key_size, 9, 2, 1]):
        time, value = rng.randrange(-500, 0), 0
        for _ in range(length):
            time += rng.choice([1, 1, 1, 5, 6])
            value = value if rng.random() < repeat_probability else rng.randrange(-3, 4)
            records.append((key, time, value))
    return records


def group_by_key(records):
    return [list(group) for _, group in groupby(records, lambda record: record[0])]


def test_neighbours(spark, records):
    neighbour_specs = {"back": previous("value", 3), "on": following("value", 2)}
    result = with_neighbours(
        make_df(spark, records, SCHEMA), ["key"], ["time"], **neighbour_specs
    )
    expected = []
    for group in group_by_key(records):
        padded = [None] * 3 + [value for *_, value in group] + [None] * 2
        expected += [
            (*record, padded[i], padded[i + 5]) for i, record in enumerate(group)
        ]
    assert rows(result) == expected


@pytest.mark.parametrize("min_rows", [1, 3])
def test_aggregate_runs(spark, min_rows, records):
    result = aggregate_runs(
        make_df(spark, records, SCHEMA),
        ["key"],
        ["time"],
        lambda row, next_row: row("value") == next_row("value"),
        {"first": first_in_run("time"), "last": last_in_run("time")},
        min_rows,
    )
    runs = [
        list(run) for _, run in groupby(records, lambda record: (record[0], record[2]))
    ]
    expected = [
        (r[0][0], len(r), r[0][1], r[-1][1]) for r in runs if len(r) >= min_rows
    ]
    assert rows(result) == sorted(expected)


def test_running_totals(spark, records):
    df = make_df(spark, records, SCHEMA)
    sums = [
        n
        for group in group_by_key(records)
        for n in accumulate(value for *_, value in group)
    ]
    result = with_running_aggregates(df, ["key"], ["time"], {"so_far": total("value")})
    assert rows(result) == [
        (*record, n) for record, n in zip(records, sums, strict=True)
    ]


def test_sessionize(spark, records):
    expected = []
    for key, time, _ in records:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 5:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert (
        rows(sessionize(make_df(spark, records, SCHEMA), ["key"], 5, {"n": count()}))
        == expected
    )


def test_totals_as_of(spark, records):
    as_of_points = [(key, time) for key in (0, 1, 9) for time in range(-520, 400, 23)]
    result = with_totals_as_of(
        make_df(spark, as_of_points, "key INT, time INT"),
        make_df(spark, records, SCHEMA),
        ["key"],
        {"n": count()},
    )
    assert rows(result) == [
        (key, time, sum(k == key and t <= time for k, t, _ in records) or None)
        for key, time in as_of_points
    ]


def test_totals_in_period(spark, records):
    periods = [
        (k, t, t + span)
        for k in (0, 1, 9)
        for t in (-600, -300, -1)
        for span in (0, 700)
    ]
    result = with_totals_in_period(
        make_df(spark, periods * 2, "key INT, from_time INT, to_time INT"),
        make_df(spark, records, SCHEMA),
        ["key"],
        {"n": count()},
    )
    assert rows(result) == [
        (
            key,
            start,
            end,
            sum(k == key and start <= t <= end for k, t, _ in records) or None,
        )
        for key, start, end in sorted(periods * 2)
    ]


@pytest.mark.parametrize(
    "time", ["id % 1000", "7"], ids=["busy key", "flood of copies"]
)
def test_hot_key_is_split_into_small_slices(spark, time):
    n = 300_000
    df = spark.range(n).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key", f"{time} AS time"
    )
    sliced = slice_groups(df, ["key"], ["time"], before=3)
    sizes = [
        size for (size,) in rows(sliced.rows.groupBy("key", SLICE).count(), "count")
    ]
    assert max(sizes) < n / 15
    assert sum(sizes) < n * 1.1
    assert sliced.rows.filter(sliced.is_own).count() == n


def test_uniform_keys_are_not_sliced(spark):
    df = spark.range(300_000).selectExpr("id % 5000 AS key", "id AS time")
    assert slice_groups(df, ["key"], ["time"], before=3).cuts == []


def test_slicing_rejects_unsupported_order_column_type(spark):
    with pytest.raises(TypeError, match="time"):
        slice_groups(spark.range(1).selectExpr("id", "0.5 AS time"), ["id"], ["time"])


def test_only_hot_keys_are_salted(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 999)) AS key"
    )
    salted, replicated = salt_hot_keys(df, df.select("key").distinct(), ["key"])
    assert rows(replicated.groupBy("key").count().filter("count > 1"), "key") == [
        ("hot",)
    ]
    assert salted.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 20_000
    assert salted.join(replicated, ["key", SLICE]).count() == 300_000


@pytest.mark.parametrize(("bound", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, capsys, bound, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", bound)
    joined = lookup_join(spark.range(100), spark.range(10), ["id"])
    joined.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert joined.count() == 10


def test_local_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a", "nullif(id % 3, 0) AS b"
    )
    deduplicated = drop_local_duplicates(df)
    assert deduplicated.count() < 60_100
    assert rows(deduplicated.distinct()) == rows(df.distinct())


def test_connected_components(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1300), 300)
    star_edges = [(2500, leaf) for leaf in range(2000, 3000)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges = [*zip(path, path[1:], strict=False), *star_edges, *cycle_edges, (7, 7)]
    labels = rows(connected_components(make_df(spark, edges, "a INT, b INT")))
    nodes = [1, 2, 3, *range(1000, 1300), *range(2000, 3000)]
    assert labels == [(node, node // 1000 * 1000 or 1) for node in nodes]


def test_edge_contraction_preserves_components_and_degrees(spark):
    clique = [(a, b) for a in range(10, 40) for b in range(10, a)]
    edges = make_df(spark, [*clique, (3, 2), (1, 4), (4, 3)], "a INT, b INT").coalesce(
        1
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 2),
        *((n, 10, 29) for n in range(10, 40)),
    ]
    assert rows(graphs.contract_edges(edges)) == expected


@pytest.mark.parametrize("length", [1, 2, 8, 37])
def test_forest_roots(spark, length):
    edges = [(node + 1, node) for node in range(length)] + [(101, 100), (102, 100)]
    actual = rows(find_forest_roots(make_df(spark, edges, "node INT, parent INT")))
    expected = [(node, 0, node) for node in range(1, length + 1)] + [
        (101, 100, 1),
        (102, 100, 1),
    ]
    assert Counter(actual) == Counter(expected)
