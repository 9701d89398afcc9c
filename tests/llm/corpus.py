"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_no",
    "fields",
    "key",
    "host",
    "blob",
    "digest",
    "id",
    "before",
    "words",
    "a.b",
    "_salt",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vel dor é nin pa"
) -> str:
    """Generate random words from the given syllables, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


# Alphabets that mimic Base64 data, minified code and languages written without spaces.
SPACELESS_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    "{}[]\"':,_relvs01\n",
    "漢字文本中国語の。",
)


def generate_spaceless_text(alphabet: str, length: int) -> str:
    return "".join(random.Random(0).choices(alphabet, k=length))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï cöde 😀 漢字  İß \x00 　end  \n\n <s> <|endoftext|> ▁ ▁a ",
    "unbroken" * 3000,
    generate_prose(1, 30_000),
]


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=None if text is None else len(text),
    )


def make_edge_case_documents() -> list[dict]:
    """Return documents covering the edge-case texts, an all-null row, a null ID, a duplicate row and a duplicate ID."""
    return [
        *[make_document(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        make_document(None, None, None, None),
        make_document(None, generate_prose(2, 70), None, None),
        make_document(9100, generate_prose(3, 80)),
        make_document(9100, generate_prose(3, 80)),
        make_document(9100, generate_prose(4, 90)),
    ]


def create_documents_df(spark, docs: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(docs, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )


def kept_clashing_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def write_corpus(folder, docs: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def read_sample_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()
