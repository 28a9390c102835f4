"""Tests for line parsing, output sinks and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from milepost.plans.radar import speed_fines
from milepost.schema import REPORT_FIELDS
from milepost.sources.files import FileSystem
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.scratch import materialize, get_shared_dir
from milepost.sources.sinks import write_csv_file, write_table
from milepost.sources.text import validate_lines, parse_lines, scan_lines
from tests.support import rows, make_df

# Synthetic test data; most of these lines are intentionally malformed.
LINE_CASES = {
    "1,2,3,4,5,6,7,8": (1, 2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8,,": (1, 2, 3, 4, 5, 6, 7, 8),
    "+1,-2,0000000000003,4,5,6,7,-0": (1, -2, 3, 4, 5, 6, 7, 0),
    "2147483647,-2147483648,3,4,5,6,7,8": (2**31 - 1, -(2**31), 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7": "wrong_arity",
    "1,2,3,4,5,6,7,": "wrong_arity",
    "1,2,3,4,5,6,7,8,9": "wrong_arity",
    ",1,2,3,4,5,6,7,8": "wrong_arity",
    "1;2;3;4;5;6;7;8": "wrong_arity",
    "": "wrong_arity",
    "1,2,,4,5,6,7,8": "bad_integer",
    "1 ,2,3,4,5,6,7,8": "bad_integer",
    "1,2,3.5,4,5,6,7,8": "bad_integer",
    "1,2,3,4,5,6,7,2147483648": "bad_integer",
    "1,2,3,4,5,6,7,8\x85": "bad_integer",
    "1,2,3,4,5,6,7,٨": "bad_integer",
    '"1",2,3,4,5,6,7,8': "bad_integer",
    "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos": "bad_integer",
}
KEY_VALUE_SCHEMA = "key INT, value STRING"


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line STRING")


def test_validate_lines_returns_fields_or_error_status(spark):
    validated = rows(
        validate_lines(make_lines_df(spark, LINE_CASES)),
        "line",
        "status",
        *REPORT_FIELDS,
    )
    assert {r[0]: r[2:] if r[1] == "ok" else r[1] for r in validated} == LINE_CASES


@pytest.mark.parametrize("bad", ["1,2,3", "1,2,3,4,5,6,7,2147483648"])
def test_malformed_line_raises_even_if_filtered_downstream(spark, bad):
    lines_df = make_lines_df(spark, ["1,2,99,4,5,6,7,8", bad])
    with pytest.raises(
        SparkRuntimeException, match=f"{LINE_CASES.get(bad, 'wrong_arity')}: {bad}"
    ):
        speed_fines(parse_lines(lines_df)).count()
    assert speed_fines(parse_lines(lines_df, skip_malformed=True)).count() == 1


def test_scan_lines_includes_unescaped_file_name(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(b"x\r\n\ny")
    assert rows(scan_lines(spark.read, tmp_path)) == [
        ("a b+c%20.csv", v) for v in ("", "x", "y")
    ]


@pytest.mark.parametrize("can_concatenate", [True, False])
@pytest.mark.parametrize("n", [0, 1000])
def test_write_csv_file_overwrites_with_single_file(
    spark, tmp_path, monkeypatch, can_concatenate, n
):
    if not can_concatenate:
        monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: False)
    (tmp_path / "out.csv").write_text("earlier\n")
    written_df = write_csv_file(
        spark.range(n, numPartitions=5), str(tmp_path), "out.csv"
    )
    lines = (tmp_path / "out.csv").read_text().splitlines(keepends=True)
    assert sorted(lines, key=int) == [f"{i}\n" for i in range(n)]
    assert written_df.count() == n
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["out.csv"]


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(
        make_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA),
        str(tmp_path),
        "t",
        ["key"],
    )
    rewritten_df = write_table(
        make_df(spark, [(2, "c")], KEY_VALUE_SCHEMA), str(tmp_path), "t", ["key"]
    )
    assert rows(rewritten_df) == [(2, "c")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_dir(spark).removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2
        )
        table.replace(
            make_df(spark, [(1, "a"), (2, "b"), (3, None), (4, "d")], KEY_VALUE_SCHEMA)
        )
        return table

    def test_merge_writes_only_changed_rows(self, spark, table, tmp_path):
        updates_df = make_df(spark, [(2, "B"), (3, None), (5, "e")], KEY_VALUE_SCHEMA)
        version = table.merge(updates_df, replacing=table.read().filter("key <= 3"))
        assert rows(table.read()) == [(2, "B"), (3, None), (4, "d"), (5, "e")]
        assert rows(table.read(version - 1), "key") == [(1,), (2,), (3,), (4,)]
        written_df = spark.read.parquet(str(tmp_path / "slot-1"))
        assert rows(written_df, "key") == [(1,), (2,), (5,)]

    def test_lookup_reads_snapshot_before_given_version(self, spark, table):
        table.merge(
            make_df(spark, [(2, "B")], KEY_VALUE_SCHEMA),
            replacing=table.read().filter("key <= 2"),
        )
        keys_df = make_df(spark, [(1,), (2,), (2,), (9,)], "key INT")
        actual = [rows(table.lookup(keys_df, before=version)) for version in range(3)]
        assert actual == [[], [(1, "a"), (2, "b")], [(2, "B")]]
        assert [table.before(version).count() for version in range(3)] == [0, 4, 3]

    def test_compaction_bounds_read_amplification_and_storage(
        self, spark, table, tmp_path
    ):
        table.merge(table.read().limit(0), replacing=table.read().filter("key = 1"))
        for version in range(2, 12):
            table.merge(make_df(spark, [(2, str(version))], KEY_VALUE_SCHEMA))
        assert rows(table.read()) == [(2, "11"), (3, None), (4, "d")]
        assert rows(table.read(8)) == [(2, "8"), (3, None), (4, "d")]
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
        assert len(list(tmp_path.iterdir())) == 6
        with pytest.raises(LookupError):
            table.read(1)

    def test_merge_is_idempotent_per_version(self, spark, table):
        for value in ("first", "second"):
            table.merge(make_df(spark, [(1, value)], KEY_VALUE_SCHEMA), version=1)
        assert rows(table.read().filter("key = 1")) == [(1, "first")]

    def test_uncommitted_write_is_ignored_and_overwritten(self, spark, table, tmp_path):
        make_df(spark, [(9, "torn")], KEY_VALUE_SCHEMA).write.parquet(
            str(tmp_path / "slot-1")
        )
        assert table.read().count() == 4
        table.merge(make_df(spark, [(5, "e")], KEY_VALUE_SCHEMA))
        assert rows(table.read().filter("key > 4")) == [(5, "e")]
