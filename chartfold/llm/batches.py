"""Process text in size-bounded Arrow batches within Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartfold.llm.rows import sanitize_text, with_fields
from chartfold.sources import files
from chartfold.sources.scratch import get_run_folder

# Intermediate arrays use a few dozen times as much memory as the input batch.
BATCH_BYTES = 2 * 2**20

_shipped_to = WeakSet()
_ship_lock = Lock()


def _zip_package(package: Path) -> bytes:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as writer:
        for module in sorted(package.rglob("*.py")):
            writer.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return archive.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that executors can import it without having it installed."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if package.is_dir() and spark.sparkContext not in _shipped_to:
            path = f"{get_run_folder(spark)}/{package.name}-modules.zip"
            files.write_bytes(spark, path, _zip_package(package))
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _shipped_to.add(spark.sparkContext)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size of at most ``budget``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, along with their offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of ``texts_to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def text_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return np.diff(texts_to_bytes(texts)[1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split strings on ASCII whitespace and return all words in order, along with the word count per string."""
    data, offsets = texts_to_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = bytes_to_texts(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def _batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    # Add a per-row overhead, since even an empty string needs a signature or a model input window.
    return slice_by_budget(sizes + 256, budget)


def with_text_results(
    docs: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which returns one array per column for each batch of text.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    ship_library(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def compute_results(texts: pa.Array) -> pa.Array:
        batch_results = [
            compute(texts[batch_slice])
            for batch_slice in _batch_slices(text_byte_lengths(texts), budget)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(columns), output_schema.names)
                for columns in batch_results
            ]
        )

    return with_fields(
        docs, compute_results(sanitize_text(text_column)), output_schema.names
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: StructType | str,
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition. It must yield output batches as one array per column of ``schema``.

    Each input batch holds about ``budget`` bytes of string data. String columns must not contain nulls.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(text_byte_lengths(batch[name]) for name in text_columns)
            yield from (
                batch[batch_slice] for batch_slice in _batch_slices(sizes, budget)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), output_schema.names)
            for columns in compute(split_batches(batches))
        )
        # Python workers are reused across tasks and would otherwise hold on to freed memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable],
    schema: StructType | str,
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``compute`` to each batch independently."""
    return map_partitions(df, lambda batches: map(compute, batches), schema, budget)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
