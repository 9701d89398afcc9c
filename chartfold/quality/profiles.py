"""Column-level profiles. Each reads its tables once and shuffles only counts or sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from chartfold.functions.codes import opposition_code, sex_code, status_code
from chartfold.functions.dates import normalize_date, detect_date_format
from chartfold.functions.identifiers import patient_number
from chartfold.operators.cleaning import CLEANING_RULES
from chartfold.operators.feed import delay_seconds
from chartfold.operators.frames import union_all
from chartfold.sources.schemas import SOURCES, Datasets

# Cleaning rules that return null for values they cannot parse.
_LOSSY_RULES = (patient_number, normalize_date, sex_code, status_code, opposition_code)


def _is_blank_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"trim(`{field.name}`) = ''"
    if isinstance(field.dataType, ArrayType):
        return f"array_size(`{field.name}`) = 0"
    return "false"


def profile_nulls(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and blanks (blank strings or empty arrays) per dataset and column."""

    def profile_dataset(dataset: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.expr(f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                           count_if(`{field.name}` IS NULL) AS null_count,
                           count_if({_is_blank_sql(field)}) AS blank_count)""")
            for field in df.schema
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.lit(dataset).alias("dataset"), F.inline("columns")
        )

    return union_all([profile_dataset(dataset, df) for dataset, df in datasets.items()])


def profile_row_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, distinct rows, distinct patient numbers and null patient numbers per dataset."""

    def profile_dataset(dataset: str, df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*df.columns).count()
        counts_by_number = distinct_rows.groupBy("ipp").agg(
            F.sum("count").alias("copies"), F.count("*").alias("variants")
        )
        return counts_by_number.selectExpr(
            f"'{dataset}' AS dataset",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(variants), 0) AS distinct_rows",
            "count(ipp) AS distinct_numbers",
            "coalesce(sum(copies) FILTER (WHERE ipp IS NULL), 0) AS null_numbers",
        )

    return union_all([profile_dataset(dataset, df) for dataset, df in datasets.items()])


def estimate_distinct_counts(
    datasets: Mapping[str, DataFrame], precision_bits: int = 15
) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog cardinality estimate per dataset and column.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, 0.6% by default. Values are hashed
    first because the sketch would otherwise ignore empty strings.
    """

    def profile_dataset(dataset: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.expr(f"""struct('{name}' AS column_name, count(`{name}`) AS filled_rows,
                           hll_sketch_estimate(
                               hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {precision_bits}))
                               AS distinct_estimate)""") for name in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.lit(dataset).alias("dataset"), F.inline("columns")
        )

    return union_all([profile_dataset(dataset, df) for dataset, df in datasets.items()])


def find_heavy_hitters(
    datasets: Mapping[str, DataFrame], min_share: float = 0.0025
) -> DataFrame:
    """Find patient numbers covering at least ``min_share`` of a Silver dataset's rows with a non-null ``ipp``.

    A frequent-items sketch selects at most ``2 / min_share`` candidates regardless of table size,
    and a second scan counts only those. This avoids shuffling one row per patient number.
    """

    def tag_candidates(dataset: str, df: DataFrame) -> DataFrame:
        patient_numbers = df.select("ipp").filter("ipp IS NOT NULL")
        candidates = patient_numbers.stat.freqItems(["ipp"], min_share / 2).select(
            F.explode("ipp_freqItems").alias("candidate")
        )
        tagged_df = patient_numbers.join(
            F.broadcast(candidates), F.col("ipp") == F.col("candidate"), "left"
        )
        return tagged_df.select(
            F.lit(dataset).alias("dataset"), F.col("candidate").alias("ipp")
        )

    return (
        union_all([tag_candidates(dataset, df) for dataset, df in datasets.items()])
        .groupBy("dataset", "ipp")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "numbered_rows", F.sum("row_estimate").over(Window.partitionBy("dataset"))
        )
        .filter(
            F.isnotnull("ipp")
            & (F.col("row_estimate") >= min_share * F.col("numbered_rows"))
        )
    )


def find_nullified_values(bronze: Datasets) -> DataFrame:
    """Return the raw values that cleaning converts to null, with a row count for each."""
    unpivoted_dfs = []
    for source, df in zip(SOURCES, bronze):
        nullified_columns = {
            name: F.when(rule(F.col(name)).isNull(), F.col(name))
            for name, rule in CLEANING_RULES[source].items()
            if rule in _LOSSY_RULES
        }
        tagged_df = df.withColumns({"dataset": F.lit(source.name), **nullified_columns})
        unpivoted_dfs.append(
            tagged_df.unpivot(
                "dataset", list(nullified_columns), "column_name", "raw_value"
            )
        )
    nullified_values = union_all(unpivoted_dfs).filter("raw_value IS NOT NULL")
    return nullified_values.groupBy("dataset", "column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def profile_date_formats(bronze: Datasets) -> DataFrame:
    """Return the row count and date range for each format found in each date column."""
    unpivoted_dfs = [
        df.withColumn("dataset", F.lit(source.name)).unpivot(
            "dataset",
            [
                name
                for name, rule in CLEANING_RULES[source].items()
                if rule is normalize_date
            ],
            "column_name",
            "text",
        )
        for source, df in zip(SOURCES, bronze)
    ]
    # Dates repeat heavily, so aggregate first and parse each distinct string once.
    value_counts = (
        union_all(unpivoted_dfs).groupBy("dataset", "column_name", "text").count()
    )
    raw_date = F.col("text")
    date_format = (
        F.when(raw_date.isNull(), "missing")
        .when(F.isnull("day"), "unreadable")
        .otherwise(detect_date_format(raw_date))
    )
    return (
        value_counts.withColumn("day", normalize_date(raw_date))
        .groupBy("dataset", "column_name", date_format.alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def estimate_delay_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate message delay percentiles per site, with a relative rank error of at most ``1 / accuracy``."""
    delays = feed.select(
        "message_id", "site", delay_seconds().cast("double").alias("delay")
    ).distinct()
    estimates = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_site = delays.groupBy("site").agg(
        F.count("*").alias("messages"), estimates.alias("delays")
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "delays"))
    return per_site.select(
        "site", by_percentile.alias("percentile_no", "delay_seconds"), "messages"
    ).select("site", "percentile_no", "messages", "delay_seconds")
