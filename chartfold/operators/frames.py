"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on expensive columns without predicate pushdown, which would make Spark compute them twice."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return df.select(F.inline(F.when(predicate, F.array(F.struct(*df.columns)))))
