"""Helpers for text spans: ``(kind, start, end)`` in code points, with an exclusive end."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""
    kind_order = F.array(*map(F.lit, kinds))

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def filter_spans(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def mask_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share the first one's mask."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
