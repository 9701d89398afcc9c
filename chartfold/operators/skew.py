"""Data skew handling: keep a key with a large share of the rows from overloading one task.

Hospitals file unidentified patients under catch-all IPPs, so hot keys are expected. Most
operators pre-aggregate per key, which removes the skew. Those that must keep every row use
this module to detect hot keys and process them separately.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

HOT_ROWS_SETTING = "spark.chartfold.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000
TASK_ROWS_SETTING = "spark.chartfold.taskRows"
DEFAULT_TASK_ROWS = 150_000
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SAMPLE_ROWS_PER_HOT_KEY = 50
# A key outside the top thousand holds less than 0.1% of the rows and is not treated as hot.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 2048
# Stored rows are rarely smaller, so inputs below this size times the hot key threshold need no sampling.
_MIN_ROW_BYTES = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of ``keys``, and the number of salt buckets for their rows.

    They only affect where a row is processed; no result depends on them.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def named(self, *keys: str) -> "HotKeys":
        """Return a copy with the same hot values and different key column names."""
        return replace(self, keys=keys)

    def test(self) -> Column:
        """Return a predicate that is true for rows with a hot key, and never null."""
        hash_literals = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})")

    def split(self, df: DataFrame, usual: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the rows with hot keys and ``usual`` to all others, then union the results."""
        if not self:
            return usual(df)
        return usual(df.filter(~self.test())).unionByName(hot(df.filter(self.test())))


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count at which a key is too large for one task, from the session config."""
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's inputs from file statistics. Spark reports unknown sizes as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def repartition_by_row_count(
    df: DataFrame, key: str, proxy_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by a non-skewed key, scaling the number of partitions with the row count.

    Spark sizes tasks by shuffled bytes, which is too coarse ahead of work that multiplies the rows or
    holds several copies of them. ``proxy_df`` has about as many rows as ``df`` and is cheaper to count.
    """
    spark = df.sparkSession
    proxy_df = df if proxy_df is None else proxy_df
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if estimate_input_bytes(proxy_df) < rows_per_task * _MIN_ROW_BYTES:
        return df.repartition(key)
    return df.repartition(
        max(
            math.ceil(proxy_df.count() / rows_per_task),
            spark.sparkContext.defaultParallelism,
        ),
        key,
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], via: Transform | None = None
) -> HotKeys:
    """Estimate which keys are hot from a small sample. This triggers a Spark job, unless the input is tiny.

    ``via`` derives the keys from the sampled rows, for keys that are expensive to compute on the full input.
    """
    threshold = get_hot_key_threshold(df)
    if estimate_input_bytes(df) < threshold * _MIN_ROW_BYTES:
        return HotKeys(tuple(keys), (), 1)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    sample = df.sample(fraction, seed=0)
    counts = (
        (via(sample) if via else sample)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    top_keys = (
        counts.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    num_salts = (
        math.ceil(top_keys[0]["count"] / fraction / threshold) + 1 if top_keys else 1
    )
    return HotKeys(
        tuple(keys), tuple(row["hash"] for row in top_keys), min(num_salts, _MAX_SALTS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot keys to spread their rows over many tasks.

    Only the rows of ``right`` with hot keys are replicated, once per salt. Pass ``hot`` when the hot keys
    can be detected from something cheaper than ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the table's repeated rows")
    if hot is None:
        hot = find_hot_keys(left, keys)
    if not hot:
        return left.join(right, list(keys), how)
    # The partition ID separates exact duplicates and, unlike a random number, is the same when a
    # failed task is retried.
    hashable_cols = [
        name
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(hot.salts)
    ).cast("int")
    max_salt = F.when(hot.test(), hot.salts - 1).otherwise(0)
    salted_left = left.withColumn("_salt", F.when(hot.test(), salt).otherwise(0))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def find_hot_pair_keys(pairs: DataFrame) -> HotKeys:
    """Find the hot keys across the ``a`` and ``b`` columns combined."""
    return find_hot_keys(
        pairs,
        ["end"],
        via=lambda sample: sample.selectExpr("explode(array(a, b)) AS end"),
    )


def join_pair_sides(
    pairs: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``a`` and ``b`` to the first column of ``lookup_df``, adding the others as ``<name>_a`` and ``<name>_b``."""
    hot = find_hot_pair_keys(pairs) if hot is None else hot
    for side in ("a", "b"):
        renamed = lookup_df.toDF(
            side, *[f"{name}_{side}" for name in lookup_df.columns[1:]]
        )
        pairs = salted_join(pairs, renamed, [side], how, hot.named(side))
    return pairs


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates to every row, computed over all rows with the same non-null key.

    Rows with hot keys are not shuffled: their aggregates, one row for each of a bounded number
    of keys, are added with a broadcast join.
    """

    def aggregate_by_window(subset: DataFrame) -> DataFrame:
        return subset.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    def aggregate_by_broadcast(subset: DataFrame) -> DataFrame:
        aggregated = subset.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return subset.join(F.broadcast(aggregated), list(keys))

    if hot is None:
        hot = find_hot_keys(df, keys)
    return hot.split(df, usual=aggregate_by_window, hot=aggregate_by_broadcast)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Check whether the DataFrame is small enough to broadcast.

    This triggers a Spark job, unless it is a full scan of a stored table whose files already exceed the limit.
    """
    if (
        df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        and estimate_input_bytes(df) > max_bytes
    ):
        return False
    size_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    Pass the result of ``fits_broadcast`` as ``small`` to reuse one size check across several joins.
    """
    if small is None:
        small = fits_broadcast(lookup_df)
    return (
        df.join(F.broadcast(lookup_df), list(keys), how)
        if small
        else salted_join(df, lookup_df, keys, how)
    )
