"""Mix data sources to target weights using only DataFrame functions.

Each source gets a word budget, which is filled first with full epochs that include every document
once. The remainder is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006):
each document's sampling key is an exponential variate divided by its quality, and documents are
selected in ascending key order until their cumulative size reaches the remaining budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.llm.rows import (
    WORD_PATTERN,
    wrap_columns,
    null_safe_group_key,
    named,
    materialize_with_row_no,
    unwrap_columns,
    sanitize_text,
    with_running_total,
)
from chartfold.operators.skew import look_up
from chartfold.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-3


def prose_quality(text: Column) -> Column:
    """Score plain prose as 1, halving for every 2% of the text that is markup, symbols or exclamation marks."""
    noise_ratio = F.regexp_count(text, F.lit(r"[!#$%&*<>|{}]")) / F.greatest(
        F.octet_length(text), F.lit(1)
    )
    return F.pow(0.5, noise_ratio / 0.02)


def with_sampling_keys(
    docs: DataFrame,
    quality: Column | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's word count ``size`` and its ``mix_key``, an exponential variate divided by its quality.

    ``quality`` defaults to ``prose_quality``; null and non-positive values are clamped to a small minimum.
    The variate comes from a hash of the seed, id and text, so it is deterministic regardless of partitioning.
    """
    clean_text = sanitize_text(text)
    quality = (prose_quality(clean_text) if quality is None else quality).cast("double")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(doc_id), clean_text), 12)
        + 0.5
    ) / float(2**52)
    key = -F.log(uniform) / F.greatest(
        F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return docs.withColumns(
        {
            "size": F.regexp_count(clean_text, F.lit(WORD_PATTERN)).cast("bigint"),
            "mix_key": key,
        }
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            expr
            for name, weight in weights.items()
            for expr in (null_safe_group_key(F.lit(name)), F.lit(float(weight)))
        ]
        return sources.withColumn(
            "weight", F.coalesce(F.create_map(*entries)[F.col("source")], F.lit(0.0))
        )
    ranked_df = with_running_total(
        sources.withColumn("all", F.lit(0)), "all", ["source"], F.lit(1)
    )
    round_robin_weight = F.array(*[F.lit(float(weight)) for weight in weights])[
        (F.col("before") % len(weights)).cast("int")
    ]
    return materialize(
        ranked_df.select(*sources.columns, round_robin_weight.alias("weight")),
        "weights",
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = (F.col("source_size") * max_epochs).cast("double")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight, (share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_cutoffs(key_totals: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the largest ``key`` sampled in each source's partial epoch, and how many of its ``rows`` are ``taken``."""
    cumulative_df = look_up(
        with_running_total(key_totals, "source", ["key"], F.col("size")),
        budgets,
        ["source"],
    )
    remaining_budget = F.expr("target - epochs * source_size - before")
    sampled_df = cumulative_df.withColumn("room", remaining_budget).filter(
        "size / rows / 2 < room"
    )
    num_sampled = F.expr(
        "least(rows, ceil(try_divide(room * rows, size) - 0.5)) AS taken"
    )
    return sampled_df.groupBy("source").agg(
        F.max(F.struct("key", "rows", num_sampled)).alias("last")
    )


def _with_tie_breaker(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``before``, a tie-breaking index for duplicate rows that straddle a budget cutoff. Other rows get 0."""
    default_df = df.withColumn("before", F.lit(0))
    if budgets.filter("last.taken < last.rows").isEmpty():
        return default_df
    is_tied = F.expr("(key = last.key AND last.taken < last.rows) IS TRUE")
    tied_df = with_running_total(
        materialize_with_row_no(df.filter(is_tied), "ties"),
        "source",
        ["row_no"],
        F.lit(1),
    )
    return default_df.filter(~is_tied).unionByName(tied_df.drop("row_no"))


def plan_mix(
    keyed_docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    source: str = "source",
) -> DataFrame:
    """Build a sampling plan from the output of ``with_sampling_keys``.

    Adds ``source_size``, the source's ``target``, and each row's words ``taken`` and number of ``copies``.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list
    assigned round-robin to the sources in code point order, nulls last. The overall budget is ``share``
    of the total size, and each source is capped at ``max_epochs`` times its own size. Documents are
    never split, so a source misses its target by at most half a document.

    Overwrite ``size`` to budget in tokens; null sizes count as 0. A null source forms its own group.
    The input is scanned twice, and only sources, sizes and keys are materialized or sorted.

    Returns one row per input row. Among duplicate rows, ``copies`` may differ by one.
    Existing columns with the same name as an output column are overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a share that are not negative, and at least one epoch"
        )
    df = keyed_docs.select(
        wrap_columns(keyed_docs),
        null_safe_group_key(named(source)).alias("source"),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.col("mix_key").alias("key"),
    )
    key_totals = df.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    key_totals = materialize(key_totals, "draws")
    sources = materialize(
        key_totals.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    budgets = _with_targets(_with_weights(sources, weights), share, max_epochs).drop(
        "weight"
    )
    budgets = budgets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    budgets = materialize(
        budgets.join(_find_sampling_cutoffs(key_totals, budgets), "source", "left"),
        "budgets",
    )

    plan_df = _with_tie_breaker(look_up(df, budgets, ["source"]), budgets)
    copies = F.expr(
        "epochs + if(key < last.key OR key = last.key AND before < last.taken, 1, 0)"
    )
    plan_df = plan_df.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return unwrap_columns(plan_df, ["size", "source_size", "target", "taken", "copies"])


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Explode each row from ``plan_mix`` into ``copies`` rows, each with a 1-based ``epoch``."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1).cast("bigint"), "copies"))
    return plan_df.withColumn("epoch", F.explode(epochs))
