"""Parquet tables laid out for key lookups without a full scan.

Rows are bucketed into folders by a hash of their key and sorted by key within each file. Small key sets
are pushed down to the scan for page skipping. Larger key sets still benefit from bucket pruning.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import HotKeys, find_hot_keys, look_up, salted_join
from chartfold.sources import files
from chartfold.sources.scratch import materialize

BUCKET_ROWS_SETTING = "spark.chartfold.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

_MAX_BUCKETS = 2**16
_PAGE_ROWS = 1000
_MAX_PUSHED_KEYS = 100
# For a longer IN list, Parquet skips pages using only the list's min and max.
_KEYS_PER_FILTER = 10
# Broadcasts are resent through the driver for every job of every batch, so they must stay small.
_MAX_BROADCAST_ROWS = 2**15
_BUCKET_FIELDS = [
    StructField("_buckets", IntegerType()),
    StructField("_bucket", IntegerType()),
]


def _bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


class LookupKeys:
    """The distinct non-null values of a numeric column to look up, materialized so the input is read only once."""

    def __init__(self, df: DataFrame, column: str):
        self.keys = materialize(
            df.select(F.col(column).alias("key")).dropna().distinct(), "keys"
        )
        self._count = self.keys.count()
        self._listed = (
            [str(key) for (key,) in self.keys.collect()]
            if self._count <= _MAX_PUSHED_KEYS
            else None
        )
        self._sieve = (
            BloomFilter(self.keys, _MAX_BROADCAST_ROWS)
            if self._count > _MAX_BROADCAST_ROWS
            else None
        )
        self.buckets = cache(self._buckets)

    def _buckets(self, num_buckets: int) -> list[int]:
        return [
            bucket
            for (bucket,) in self.keys.select(_bucket("key", num_buckets))
            .distinct()
            .collect()
        ]

    def among(
        self, df: DataFrame, key: str, hot: Callable[[], HotKeys] | None = None
    ) -> DataFrame:
        """Keep the rows whose ``key`` is a lookup key. For large key sets, only a fixed-size Bloom filter is broadcast.

        Hot keys matter only in that case. They come from ``hot`` if given, and otherwise from sampling the rows.
        """
        if self._sieve:
            keys = self.keys.toDF(key).hint("merge")
            return salted_join(
                self._sieve.passed(df, key),
                keys,
                [key],
                "left_semi",
                hot() if hot else None,
            )
        if self._listed is None:
            return look_up(df, self.keys.toDF(key), [key], "left_semi", small=True)
        predicates = [
            f"{key} IN ({', '.join(batch)})"
            for batch in batched(self._listed, _KEYS_PER_FILTER)
        ]
        return df.filter(" OR ".join(predicates) or "false")


class LookupTable(Protocol):
    """A table whose rows can be looked up by one of its columns."""

    def find(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the rows matching the lookup keys."""


def build_sorted_writer(df: DataFrame, *sort_columns: str) -> DataFrameWriter:
    """Build a writer for sorted files with small pages, so that page statistics locate a key precisely."""
    return df.sortWithinPartitions(*sort_columns).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


def build_bucketed_writer(df: DataFrame, key: str, row_count: int) -> DataFrameWriter:
    """Build a writer for the bucketed layout that ``ByKey.open`` reads."""
    rows_per_bucket = int(
        df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
    )
    num_buckets = min(math.ceil(row_count / rows_per_bucket), _MAX_BUCKETS)
    if num_buckets <= 1:
        return build_sorted_writer(df, key)
    bucketed = df.withColumns(
        {"_buckets": F.lit(num_buckets), "_bucket": _bucket(key, num_buckets)}
    )
    # Rebalancing splits a bucket skewed by a placeholder patient number across several write tasks.
    writer = build_sorted_writer(
        bucketed.hint("rebalance", "_bucket"), "_buckets", "_bucket", key
    )
    return writer.option("partitionOverwriteMode", "static").partitionBy(
        "_buckets", "_bucket"
    )


@dataclass(frozen=True)
class ByKey:
    """A lookup table on the numeric column ``key``. Any DataFrame works, but only the stored layout avoids a full scan."""

    rows: DataFrame
    key: str
    buckets: int = 1

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> "ByKey":
        """Open a table written with ``build_bucketed_writer``."""
        folders = [
            name
            for name in files.list_child_names(spark, path)
            if name.startswith("_buckets=")
        ]
        if not folders:
            return cls(spark.read.schema(schema).parquet(path), key)
        df = spark.read.schema(StructType([*schema, *_BUCKET_FIELDS])).parquet(path)
        return cls(df, key, int(folders[0].partition("=")[2]))

    @classmethod
    def stored_once(cls, df: DataFrame, folder: str, key: str) -> "ByKey":
        """Write the rows to a content-addressed subfolder, unless an earlier run already did, and open the table."""
        spark = df.sparkSession
        digest = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
        row_count, digest = df.agg(F.count("*"), digest).first()
        path = f"{folder}/{row_count}-{int(digest or 0) % 2**64:016x}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            build_bucketed_writer(df, key, row_count).mode("overwrite").parquet(path)
        return cls.open(spark, path, df.schema, key)

    @cached_property
    def _hot_keys(self) -> HotKeys:
        """The table's hot keys. The rows are immutable, so one sample serves all lookups."""
        return find_hot_keys(
            self.rows.select(self.key), [self.key], via=DataFrame.dropna
        )

    def find(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the rows matching the lookup keys."""
        df = self.rows
        if self.buckets > 1:
            df = df.filter(
                f"_bucket IN ({', '.join(map(str, lookup_keys.buckets(self.buckets))) or 'NULL'})"
            )
        df = df.drop("_buckets", "_bucket")
        return lookup_keys.among(df, self.key, lambda: self._hot_keys).select(
            *df.columns
        )
