"""Incremental secret scanning of all file versions, deduplicated by content hash.

A *blob* is a file's content, identified by its SHA-256. The *ledger* is a Parquet table that records
which rule versions have scanned which blobs, and the match offsets. It stores no text, so it contains
no secrets. A run scans only the (blob, rule version) pairs missing from the ledger: new blobs against
all rules, and previously scanned blobs against new or changed rules.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.llm.batches import map_batches
from chartfold.llm.rows import wrap_columns, unwrap_columns, sanitize_text
from chartfold.llm.spans import sort_spans
from chartfold.operators.skew import fits_broadcast, salted_join
from chartfold.sources import files
from chartfold.sources.scratch import materialize, new_scratch_path

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
# Broadcast threshold for the list of pending blobs (roughly 20,000 blobs).
_FEW_BLOBS_BYTES = 2**20
_FINDINGS_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class Rule:
    """Reports leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern must be compatible with both RE2, which prefilters batches, and ``re``, which locates the matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's kind plus a hash of its definition, so any edit produces a new version."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the ``(start, end)`` offsets of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _hash_blob(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("blob")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.array(*[F.lit(rule.version) for rule in rules])


def _merge_arrays(col_name: str) -> Column:
    # Groups stay small: a blob has one ledger row per rule set change, regardless of how many paths contain it.
    return F.array_distinct(F.flatten(F.collect_list(col_name))).alias(col_name)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the versions of the ``rules`` applied and their ``findings``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        *([ledger] if files.exists(spark, ledger) else [])
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each ``(blob, rules, text)`` row against only its pending rules and return ledger rows."""

    def scan_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        findings = [[] for _ in range(batch.num_rows)]
        pending_rules = batch["rules"].flatten()
        pending_rows = np.repeat(
            np.arange(batch.num_rows), batch["rules"].value_lengths()
        )
        for rule in rules:
            version = rule.version
            rows = pc.filter(pending_rows, pc.equal(pending_rules, version))
            for row in rows.filter(
                pc.match_substring_regex(batch["text"].take(rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, *span) for span in rule.spans(batch["text"][row].as_py())
                ]
        return [batch["blob"], batch["rules"], pa.array(findings, _FINDINGS_TYPE)]

    return map_batches(blobs, scan_batch, LEDGER_SCHEMA)


def _update_ledger(
    blobs: DataFrame, contents: DataFrame, ledger: str, rules: Sequence[Rule]
) -> None:
    """Scan pending blobs and append the results. Rows are self-contained, so interrupted or repeated runs are safe."""
    scanned = (
        read_ledger(blobs.sparkSession, ledger)
        .groupBy("blob")
        .agg(_merge_arrays("rules"))
    )
    pending_rules = F.array_except(
        _rule_versions(rules), F.coalesce("rules", F.array())
    )
    pending = materialize(
        blobs.distinct()
        .join(scanned, "blob", "left")
        .filter(F.size(pending_rules) > 0),
        "due",
    )
    if pending.isEmpty():
        return
    # Deduplication starts map-side, before the single shuffle. If few blobs are pending, only their texts are shuffled.
    if fits_broadcast(pending, _FEW_BLOBS_BYTES):
        texts = contents.join(F.broadcast(pending), "blob").dropDuplicates(["blob"])
    else:
        texts = contents.dropDuplicates(["blob"]).join(pending, "blob")
    _scan_blobs(texts.withColumn("rules", pending_rules), rules).write.mode(
        "append"
    ).parquet(ledger)


def find_secrets(
    versions: DataFrame,
    ledger: str | None = None,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``blob_id`` and the ``spans`` of detected secrets to each row (e.g. one version of a file).

    Spans are ``(kind, start, end)`` in code points and cover the whole match. They are sorted by start,
    then by the order of ``rules``. Null text is treated as the empty blob, which has no spans. Findings
    from rule versions no longer in ``rules`` stay in the ledger but are not reported. If no ``ledger``
    directory is given, a temporary one is used for the lifetime of the application.

    Returns one row per input row, including duplicates. Existing columns with these two names are overwritten.
    """
    spark = versions.sparkSession
    ledger = ledger or new_scratch_path(spark, "ledger")
    paths = materialize(
        versions.select(wrap_columns(versions, keep), _hash_blob(sanitize_text(text))),
        "paths",
    )
    contents = versions.select(sanitize_text(text).alias("text")).select(
        _hash_blob(F.col("text")), "text"
    )
    _update_ledger(paths.select("blob"), contents, ledger, rules)

    def to_span(finding: Column) -> Column:
        kind = F.regexp_replace(finding["rule"], "@[0-9a-f]+$", "")
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    active_findings = F.filter(
        "findings",
        lambda finding: F.array_contains(_rule_versions(rules), finding["rule"]),
    )
    matches = read_ledger(spark, ledger).filter(F.size("findings") > 0)
    matches = (
        matches.select("blob", F.transform(active_findings, to_span).alias("spans"))
        .groupBy("blob")
        .agg(_merge_arrays("spans"))
    )
    matches = matches.withColumn(
        "spans", sort_spans(F.col("spans"), [rule.kind for rule in rules])
    )
    result_cols = {
        "blob_id": F.lower(F.hex("blob")),
        "spans": F.coalesce("spans", F.array()),
    }
    return unwrap_columns(
        salted_join(paths, matches, ["blob"]).withColumns(result_cols),
        list(result_cols),
    )
