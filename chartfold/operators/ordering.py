"""First-row selection, row numbering and lag/lead values for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.sources.scratch import materialize
from chartfold.sources.tables import create_local_table

# Output column -> (source column, row offset; -1 is the previous row).
LagLeadSpec = Mapping[str, tuple[str, int]]


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns with nulls last; structs sort nulls first by default."""
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark reduces every partition to one row per key before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given order, without moving all rows to a single partition.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it.
    There is one offset per partition, which bounds the data collected and broadcast.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_columns), "ranges", dense=True)
    partition_stats = (
        indexed.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_row_id))
        next_position += row_count
    offsets_df = create_local_table(
        rows.sparkSession, offsets, "_range int, _shift bigint"
    )
    return indexed.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )


def sequence_in_task(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    neighbours: LagLeadSpec | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the lag/lead columns specified by ``neighbours``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    lag_lead = {
        name: F.lead(column, offset).over(window)
        for name, (column, offset) in (neighbours or {}).items()
    }
    return rows.withColumns(
        {"position": F.row_number().over(window).cast("bigint"), **lag_lead}
    )


def sequence_across_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    neighbours: LagLeadSpec | None = None,
) -> DataFrame:
    """Compute the same result as ``sequence_in_task`` for a few non-null keys with too many rows for one task.

    Lag/lead values come from self-joins on a global row number, which is evenly distributed
    regardless of key skew.
    """
    numbered = with_global_row_number(rows, [*keys, *order], "_overall")
    result = numbered
    for name, (column, offset) in (neighbours or {}).items():
        shifted = numbered.select(
            *keys,
            (F.col("_overall") - offset).alias("_overall"),
            F.col(column).alias(name),
        )
        result = result.join(shifted, [*keys, "_overall"], "left")
    group_starts = materialize(
        numbered.groupBy(*keys).agg(F.min("_overall").alias("_start")), "starts"
    )
    position = (F.col("_overall") - F.col("_start") + 1).alias("position")
    return result.join(group_starts, list(keys)).select(
        *rows.columns, position, *(neighbours or {})
    )
