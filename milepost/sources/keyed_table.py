"""A versioned table on plain Parquet that supports upserts and deletes by key."""

from collections.abc import Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.operators.ranking import top_n_per_group
from milepost.sources.files import FileSystem, join_path
from milepost.sources.scratch import materialize
from milepost.sources.tables import empty_dataframe

_WHOLE, _CHANGES = "whole", "changes"


class _Commit(NamedTuple):
    version: int
    slot: int
    kind: str


class KeyedTable:
    """A merge-on-read table with one directory per version, committed by writing a marker file.

    A merge writes only a delta of changed rows, so its cost does not grow with the table. After
    ``max_changes`` deltas, the next merge compacts the table into a snapshot to keep reads fast.
    Directories are reused round-robin, so storage stays bounded while the last ``max_changes``
    versions stay readable. An interrupted write leaves no marker and is overwritten on retry.
    Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        self._spark = spark
        self._files = FileSystem(spark, table_dir)
        self._folder = table_dir
        self._schema = schema
        self._key = list(key)
        self._max_changes = max_changes

    def versions(self) -> list[int]:
        """Return the readable version numbers, oldest first."""
        return [commit.version for commit in self._log()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default."""
        empty_df = empty_dataframe(self._spark, self._schema)
        commits = self._parts(version)
        if version is not None and not commits:
            raise LookupError(f"{self._folder} does not hold version {version}")
        if not commits:
            return empty_df
        rows = self._load(commits[:1])
        if commits[1:]:
            changes = self._load(commits[1:])
            latest_changes = top_n_per_group(
                changes, self._key, [F.desc("_version")], 1, "_place"
            )
            rows = self._apply(rows, latest_changes)
        return rows.select(empty_df.columns)

    def before(self, version: int) -> DataFrame:
        """Read the table as it was before ``version``, whether or not that version is committed."""
        commits = self._parts(version - 1)
        return (
            self.read(commits[-1].version)
            if commits
            else empty_dataframe(self._spark, self._schema)
        )

    def lookup(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``lookup_keys`` in the table state prior to version ``before``.

        The table is filtered during the scan, so a small key set shuffles only the matching rows.
        ``lookup_keys`` may contain a subset of the key columns and is evaluated once.
        """
        empty_df = empty_dataframe(self._spark, self._schema)
        commits = self._parts(before - 1)
        if not commits:
            return empty_df
        keys = materialize(lookup_keys.distinct())
        matched_rows = lookup_join(self._load(commits), keys, keys.columns, "semi")
        latest_rows = top_n_per_group(
            matched_rows, self._key, [F.desc("_version")], 1, "_place"
        )
        return materialize(
            latest_rows.filter("_deleted IS NOT TRUE").select(empty_df.columns)
        )

    def replace(self, rows: DataFrame) -> int:
        """Replace the table contents with ``rows`` and return the new version number."""
        return self._commit(rows, self._next_version(), _WHOLE)

    def merge(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Upsert ``rows`` and return the new version number.

        ``replacing`` holds the existing rows being replaced: those whose key is absent from
        ``rows`` are deleted, and unchanged ones are not rewritten. Merging an already committed
        ``version`` is a no-op, which makes retries idempotent.
        """
        if version is None:
            version = self._next_version()
        elif version in self.versions():
            return version

        commits = self._parts()
        if not commits:
            return self._commit(rows, version, _WHOLE)
        changes = rows.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            changes = self._differences(replacing, rows)
        if len(commits) > self._max_changes:
            return self._commit(self._apply(self.read(), changes), version, _WHOLE)
        return self._commit(changes, version, _CHANGES)

    def _differences(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        row_struct = F.struct(*new_rows.columns)
        return (
            old_rows.select(*self._key, row_struct.alias("_old"))
            .join(
                new_rows.select(*self._key, row_struct.alias("_new")), self._key, "full"
            )
            .filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(
                F.coalesce("_new", "_old").alias("_row"),
                F.isnull("_new").alias("_deleted"),
            )
            .select("_row.*", "_deleted")
        )

    def _apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = changes.filter(~F.col("_deleted")).select(rows.columns)
        return rows.join(changes, self._key, "anti").unionByName(upserts)

    def _commit(self, rows: DataFrame, version: int, kind: str) -> int:
        commit_log = self._log()
        slot = (
            (commit_log[-1].slot + 1) % (2 * self._max_changes + 2) if commit_log else 0
        )
        rows = rows.withColumn("_version", F.lit(version).cast("long"))
        rows.write.mode("overwrite").parquet(self._path(slot))
        self._files.write_text(
            join_path(self._path(slot), f"_commit-{version}-{slot}-{kind}"), ""
        )
        return version

    def _log(self) -> list[_Commit]:
        marker_names = self._files.find(join_path(self._path("*"), "_commit-*"))
        markers = (name.split("-") for name in marker_names)
        commits = sorted(
            _Commit(int(version), int(slot), kind) for _, version, slot, kind in markers
        )
        return list(dropwhile(lambda commit: commit.kind != _WHOLE, commits))

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _parts(self, max_version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot commit and the deltas after it, up to ``max_version``."""
        commits = []
        for commit in self._log():
            if max_version is None or commit.version <= max_version:
                commits = [commit] if commit.kind == _WHOLE else [*commits, commit]
        return commits

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _deleted BOOLEAN, _version BIGINT"
        )
        return reader.parquet(*(self._path(commit.slot) for commit in commits))

    def _path(self, slot: int | str) -> str:
        return join_path(self._folder, f"slot-{slot}")
