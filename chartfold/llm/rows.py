"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(named(name), F.lit("")))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a collision-resistant key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def null_safe_group_key(value: Column) -> Column:
    """Build a non-null string key so that nulls form their own group. Keys sort by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), value.cast("string")), F.lit("1"))


def wrap_columns(df: DataFrame, keep: Sequence[str] | None = None) -> Column:
    """Wrap the caller's columns in a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*map(named, keep or df.columns)).alias("row")


def unwrap_columns(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Expand the ``wrap_columns`` struct and append ``result_cols``, which replace columns of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once."""
    computed_df = df.select(wrap_columns(df), struct.alias("fields"))
    return unwrap_columns(
        computed_df.select(
            "row", *[F.col("fields")[name].alias(name) for name in names]
        ),
        names,
    )


def materialize_with_row_no(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result so that the ids stay stable if an executor is lost."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()), label)


def with_running_total(
    df: DataFrame, group_col: str, order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows of the same non-null group.

    Rows are range-partitioned, so a large group is spread across many tasks. Only one subtotal per
    partition and group is combined across partitions. ``df`` is read twice, so it should be cheap to compute.
    """
    partitioned_df = df.withColumn("_amount", amount).repartitionByRange(
        group_col, *order_cols
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    def sum_preceding(window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_amount")

    subtotals_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = subtotals_df.select(
        group_col,
        "_range",
        sum_preceding(Window.partitionBy(group_col).orderBy("_range")).alias("_shift"),
    )
    running_total = F.col("_shift") + sum_preceding(
        Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    )
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, running_total.alias("before")
    )
