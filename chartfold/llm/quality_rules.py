"""Document-level and host-level quality rules, implemented with built-in DataFrame functions only.

If most of a host's documents fail, the few that pass are considered unreliable too. Each host's failure
rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so that a host is rejected
only when there is enough evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.llm.rows import (
    WORD_PATTERN,
    wrap_columns,
    digest,
    null_safe_group_key,
    named,
    unwrap_columns,
    sanitize_text,
)
from chartfold.operators.skew import look_up
from chartfold.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted_words",
)

# Lower and upper bounds on the prior strength, in documents, regardless of the variance between hosts.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and hosts.

    A host is rejected if its posterior failure rate minus ``host_margin`` standard deviations exceeds both
    ``max_host_failure_rate`` and the corpus-wide failure rate.
    """

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.75
    max_shouted_word_share: float = 0.5
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def document_rules(self) -> dict[str, Column]:
        """Map each rule name to a predicate that is true when a document's signals fail the rule."""
        n_words = F.col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": F.col("n_repeat_words")
            > self.max_repeat_word_share * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "shouting": F.col("n_shouted_words")
            > self.max_shouted_word_share * n_words,
        }


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL, without ``www.``. Non-URL values are used unchanged as host names."""
    host = F.regexp_extract(
        source, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return F.when(host != "", F.lower(host)).otherwise(source)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(first_word: Column, index: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", first_word, words[index + 1], words[index + 2]).alias(
                "words"
            ),
            index.alias("at"),
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )


def _repeated_word_count(trigrams: Column) -> Column:
    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        next_trigram = F.get(trigrams, index + 1)
        return F.when(
            trigram["words"] == next_trigram["words"],
            F.array(trigram["at"], next_trigram["at"]),
        )

    starts = F.flatten(F.array_compact(F.transform(trigrams, get_duplicate_positions)))
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _with_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``SIGNALS`` columns. Signals are computed per row, so no shuffle is required."""
    array_cols = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_word_count(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_shouted_words": F.regexp_count("text", F.lit(r"\p{Lu}{2}\S*")),
    }
    tokenized_df = df.withColumns(array_cols).withColumn(
        "windows", _sorted_trigrams(F.col("words"))
    )
    passthrough_cols = [name for name in df.columns if name != "text"]
    return tokenized_df.select(
        *passthrough_cols,
        *[signals[name].cast("bigint").alias(name) for name in SIGNALS]
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``documents`` and ``failures``, returning its mean and strength (in documents).

    Uses the method of moments: variance in failure rates beyond sampling noise is attributed to
    differences between hosts (Kleinman, 1973).
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, num_docs, num_failures, sum_sq_docs, weighted_sq_rates = hosts_df.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(documents**2),
        F.sum(failures**2 / documents),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_docs or mean in (0, 1):
        return mean, max_strength
    chi_square = (weighted_sq_rates - num_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (num_hosts - 1)) / (
        num_docs - sum_sq_docs / num_docs - (num_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def evaluate_hosts(
    outcomes_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate ``(host, failed)`` rows by host into documents, failures, ``host_failure_rate`` and ``host_rejected``."""
    counts_df = outcomes_df.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    )
    counts_df = materialize(counts_df, "hosts")
    mean, strength = fit_beta_prior(counts_df)
    posterior_strength = F.col("documents") + strength
    rate = (F.col("failures") + mean * strength) / posterior_strength
    lower_bound = rate - thresholds.host_margin * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return counts_df.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": lower_bound > max(thresholds.max_host_failure_rate, mean),
        }
    )


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``SIGNALS`` columns, ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. ``source_col`` contains URLs
    or host names. Documents with a null source are unrelated to each other, so they get no host failure rate
    and are evaluated individually. Null or empty text has no words and fails the ``short`` rule.

    Each input row, including duplicates, produces one output row and counts towards its host. A value exactly
    at a threshold passes. Input columns that share a name with an output column are replaced.
    """
    host = extract_host(named(source_col).cast("string")).alias("host")
    signals_df = _with_signals(
        docs.select(
            wrap_columns(docs, keep), host, sanitize_text(text_col).alias("text")
        )
    )
    failed_rules = F.array_compact(
        F.array(
            *[
                F.when(fails, name)
                for name, fails in thresholds.document_rules().items()
            ]
        )
    )
    signals_df = materialize(signals_df, "signals").withColumns(
        {"failed_rules": failed_rules, "failed": F.size(failed_rules) > 0}
    )
    hosts_df = evaluate_hosts(signals_df.filter("host IS NOT NULL"), thresholds).drop(
        "documents", "failures"
    )
    signals_df, hosts_df = (
        df.withColumn("host", null_safe_group_key(F.col("host")))
        for df in (signals_df, hosts_df)
    )
    evaluated_df = look_up(signals_df, hosts_df, ["host"]).fillna(
        {"host_rejected": False}
    )
    evaluated_df = evaluated_df.withColumn(
        "kept", ~F.col("failed") & ~F.col("host_rejected")
    )
    return unwrap_columns(
        evaluated_df,
        [*SIGNALS, "failed_rules", "host_failure_rate", "host_rejected", "kept"],
    )


def drop_rejected(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, unchanged. Digests are materialized instead of the text."""
    df = docs.select(
        wrap_columns(docs),
        named(source_col).alias("source"),
        sanitize_text(text_col).alias("text"),
    )
    df = df.withColumn(
        "digest",
        digest(F.concat(F.sha2(null_safe_group_key(F.col("source")), 256), "text")),
    )
    rejected_df = (
        evaluate_documents(df, thresholds, keep=["digest"])
        .filter("NOT kept")
        .select("digest")
        .distinct()
    )
    accepted_df = look_up(
        df.select("row", "digest"),
        materialize(rejected_df, "rejected"),
        ["digest"],
        "left_anti",
    )
    return unwrap_columns(accepted_df, [])
