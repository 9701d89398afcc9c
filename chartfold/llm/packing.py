"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Spark computes a histogram of piece lengths,
a packing plan is built from it, and each piece is assigned a slot by its rank among pieces of equal length.
Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartfold.llm.batches import (
    map_batches,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    bytes_to_texts,
)
from chartfold.llm.pack_plan import Layout, plan_layouts
from chartfold.llm.rows import (
    wrap_columns,
    named,
    materialize_with_row_no,
    unwrap_columns,
    sanitize_text,
    with_running_total,
)
from chartfold.llm.tokenizing import byte_bpe_encoder
from chartfold.sources.tables import create_local_table

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_SLOT_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, first_offset bigint
"""


def split_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    seq_len: int,
    end_id: int,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per piece with the ``keep`` columns, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each document is tokenized with byte-level BPE, terminated with ``end_id`` and split into pieces of
    ``seq_len`` tokens; the last may be shorter. Null or empty text yields one piece containing only ``end_id``.
    Duplicate rows produce duplicate pieces, and columns not in ``keep`` are dropped.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> tuple:
        ids, counts = byte_bpe_encoder(vocabulary).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype(ID_TYPE, copy=False)
        counts = counts + 1
        piece_counts = -(-counts // seq_len)
        doc_indices = run_indices(piece_counts)
        starts = seq_len * concat_ranges(0, piece_counts)
        lengths = np.minimum(counts[doc_indices] - starts, seq_len)
        id_bytes = bytes_to_texts(
            ids.view(np.uint8), ID_TYPE.itemsize * lengths_to_offsets(lengths)
        ).view(pa.binary())
        return (
            batch["row"].take(doc_indices),
            starts,
            lengths,
            counts[doc_indices],
            id_bytes,
        )

    input_df = docs.select(
        wrap_columns(docs, keep), sanitize_text(text_col).alias("text")
    )
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    schema = StructType([input_df.schema["row"], *piece_schema])
    return unwrap_columns(
        map_batches(input_df, tokenize_and_split, schema), piece_schema.names
    )


def _generate_slots(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per layout and length, with the range of piece ranks assigned to it."""
    ranks, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, count in lengths.items():
            yield length, ranks[length], ranks[
                length
            ] + count * repeats, sequence_id, count, offset
            ranks[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def pack_pieces(
    pieces: DataFrame,
    seq_len: int,
    key_cols: Sequence[str] = ("doc_id", "start"),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``length`` must be between 1 and ``seq_len``. Pieces of equal length are ordered by a hash of
    ``key_cols``, so the result is deterministic and each sequence mixes documents from across the corpus.
    The size of the collected and broadcast data is bounded by ``seq_len``.
    Duplicate pieces each get their own slot, and empty input produces empty output.
    """
    sort_key = F.xxhash64(*map(named, key_cols)).alias("draw")
    df = materialize_with_row_no(
        pieces.select(
            wrap_columns(pieces, keep), F.col("length").cast("bigint"), sort_key
        ),
        "pieces",
    )
    histogram = dict(
        df.groupBy(F.when(F.col("length").between(1, seq_len), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {seq_len}"
        )
    slots_df = create_local_table(
        pieces.sparkSession,
        list(_generate_slots(plan_layouts(histogram, seq_len))),
        _SLOT_SCHEMA,
    )
    ranked_df = with_running_total(
        df.drop("row"), "length", ["draw", "row_no"], F.lit(1)
    )
    assignments_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "before >= first_rank AND before < end_rank"
    )
    assignments_df = assignments_df.selectExpr(
        "row_no",
        "first_sequence + (before - first_rank) div per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * length AS offset",
    )
    return unwrap_columns(df.join(assignments_df, "row_no"), ["sequence_id", "offset"])


def assemble_sequences(
    packed_df: DataFrame, seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, piece ``lengths`` for the attention mask, and ``ids``.

    Sequences are padded to ``seq_len`` unless their token count is a power of two, which can be batched as is.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    num_tokens = F.col("used")
    num_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(seq_len).cast("int")
        * ID_TYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.call_function(
        "rpad", ids, num_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )
