"""A merge-on-read Parquet table that supports upserts and deletes by key.

Changed persons are spread evenly over any partitioning, so rewriting only the affected
partitions would rewrite everything for every batch. Each changeset is therefore written as a new
folder next to the last full snapshot, and readers take the latest version of each key. A folder is
committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged.
Superseded folders are left for the storage's retention policy to remove.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from chartfold.operators.skew import HotKeys
from chartfold.sources import files
from chartfold.sources.by_key import (
    ByKey,
    LookupKeys,
    build_sorted_writer,
    build_bucketed_writer,
)

_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]{8})-(snapshot|changes)")


class _TableVersion(NamedTuple):
    version: int
    kind: str
    path: str


class KeyedTable:
    """A table at ``path`` with the given ``schema``, upserted by ``keys`` (null is a valid key).

    A snapshot may hold several rows per key; a change replaces them all with one row or deletes them.
    After ``max_changes`` changesets the table is compacted into a new snapshot, which bounds the read cost.
    Concurrent writers are not supported.

    If ``found_by`` names a numeric column that is immutable per key, the files are laid out for ``find``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 100,
        found_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_changes = max_changes
        self.found_by = found_by
        # Snapshots are immutable, so cache the last one opened to avoid relisting its many files.
        self._open_snapshot = lru_cache(1)(
            partial(ByKey.open, spark, schema=self.schema, key=found_by)
        )

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first write."""
        commits = self._steps()
        return commits[-1].version if commits else 0

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot."""
        self._write(df.select(*self.schema.names), self.version + 1, "snapshot")

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Insert or replace by key, given one row per key. Rows matching ``delete_where`` delete their key."""
        commits = self._steps()
        version = commits[-1].version + 1 if commits else 1
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_columns = [
            is_deleted.alias("_deleted"),
            F.lit(version).alias("_version"),
        ]
        self._write(
            df.select(*self.schema.names, *metadata_columns), version, "changes"
        )
        if sum(commit.kind == "changes" for commit in commits) + 1 >= self.max_changes:
            self.overwrite(self.read())

    def read(
        self, only: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest version or version ``as_of``, optionally filtered to the keys in ``only``."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else self._match(df, only.select(*self.keys).distinct(), "left_semi")
            )

        return self._current(
            self._steps(as_of),
            lambda snapshot: filter_by_keys(snapshot.rows),
            filter_by_keys,
        )

    def find(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the rows whose ``found_by`` value is in ``lookup_keys``, skipping unrelated data where possible."""
        filter_by_keys = partial(lookup_keys.among, key=self.found_by)
        if self.keys == [self.found_by]:
            # A changeset holds one row per key, so the changes have no hot keys.
            filter_by_keys = partial(
                filter_by_keys, hot=lambda: HotKeys((self.found_by,), (), 1)
            )
        return self._current(
            self._steps(), lambda snapshot: snapshot.find(lookup_keys), filter_by_keys
        )

    def _current(
        self,
        commits: list[_TableVersion],
        read_snapshot: Callable[[ByKey], DataFrame],
        filter_changes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        snapshot_rows = None
        if commits and commits[0].kind == "snapshot":
            snapshot_rows = read_snapshot(self._open_snapshot(commits[0].path)).select(
                *self.schema.names
            )
        change_paths = [commit.path for commit in commits if commit.kind == "changes"]
        if not change_paths:
            return (
                self.spark.read.schema(self.schema).parquet()
                if snapshot_rows is None
                else snapshot_rows
            )
        metadata_fields = [
            StructField("_deleted", BooleanType()),
            StructField("_version", IntegerType()),
        ]
        latest = changes = filter_changes(
            self.spark.read.schema(
                StructType([*self.schema, *metadata_fields])
            ).parquet(*change_paths)
        )
        if len(change_paths) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            latest = changes.withColumn(
                "_age", F.row_number().over(latest_first)
            ).filter("_age = 1")
        upserts = latest.filter("NOT _deleted").select(*self.schema.names)
        return (
            upserts
            if snapshot_rows is None
            else self._match(snapshot_rows, changes, "left_anti").unionByName(upserts)
        )

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the keys passed to ``upsert`` after ``version``, possibly with duplicates."""
        paths = [
            commit.path
            for commit in self._folders()
            if commit.version > version
            and commit.kind == "changes"
            and self._is_complete(commit)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.keys)

    def rows_changed_since(self, version: int) -> DataFrame:
        """Return the current rows for ``keys_changed_since``, without reading files written up to ``version``."""
        commits = [commit for commit in self._steps() if commit.version > version]
        if commits and commits[0].kind == "snapshot":
            return self.read(self.keys_changed_since(version))
        return self._current(
            commits, lambda snapshot: snapshot.rows, lambda changes: changes
        )

    def _match(self, df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        other = other.select(*[F.col(key).alias(f"_other_{key}") for key in self.keys])
        return df.join(
            other,
            [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in self.keys],
            how,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if not self.found_by:
            writer = df.write
        elif kind == "snapshot":
            writer = build_bucketed_writer(df, self.found_by, df.count())
        else:
            writer = build_sorted_writer(df, self.found_by)
        writer = writer.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{version:08d}-{kind}")

    def _folders(self) -> list[_TableVersion]:
        matches = (
            _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in files.list_child_names(self.spark, self.path)
        )
        return [
            _TableVersion(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _is_complete(self, commit: _TableVersion) -> bool:
        return files.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _steps(self, as_of: int | None = None) -> list[_TableVersion]:
        """Return the last committed snapshot and the changesets committed after it, oldest first."""
        commits = []
        for commit in reversed(self._folders()):
            if (as_of is None or commit.version <= as_of) and self._is_complete(commit):
                commits.append(commit)
                if commit.kind == "snapshot":
                    break
        return commits[::-1]
