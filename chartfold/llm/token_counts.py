"""Per-document token counts, for budgeting training runs and finding texts that exceed a context limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartfold.llm.batches import text_byte_lengths, with_text_results
from chartfold.llm.tokenizing import token_counter


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    text: str = "text",
    batch_bytes: int = 2**18,
    segment_chars: int = 2**12,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``. The token count matches the tokenizer library's, without special tokens.

    Long texts are split into segments of about ``segment_chars`` at boundaries that preserve tokenization;
    text with no such boundary, such as one repeated letter, is encoded whole. Segments are encoded in batches
    of about ``batch_bytes``, so memory use does not grow with text length, and only the counts are returned
    to the JVM. Null or empty text has zero bytes and zero tokens. No shuffle is required.

    Returns one row per input row, including duplicates. Existing columns with these names are overwritten.
    """

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return text_byte_lengths(texts), token_counter(vocabulary).count(
            texts.to_pylist(), batch_bytes, segment_chars
        )

    return with_text_results(docs, text, count_batch, "n_bytes bigint, n_tokens bigint")
