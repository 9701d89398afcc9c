"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. Null, empty and duplicate rows are handled as documented by
the operators in ``chartfold.llm``, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.llm.mixing import apply_mix, plan_mix, with_sampling_keys
from chartfold.llm.near_duplicates import drop_near_duplicates
from chartfold.llm.packing import assemble_sequences
from chartfold.llm.personal_data import mask_personal_data
from chartfold.llm.quality_rules import drop_rejected
from chartfold.llm.queries import (
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    documents,
    build_packed_pieces,
)
from chartfold.llm.rows import wrap_columns, unwrap_columns
from chartfold.session import build_session
from chartfold.sources import files, layers
from chartfold.sources.scratch import new_scratch_path, scratch_scope
from chartfold.sources.tables import write_parquet


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns, plus a ``row`` struct that keeps the originals from being overwritten."""
    return docs.select(wrap_columns(docs), "doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected host."""
    return drop_rejected(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Documents without PII, including those with null text, are unchanged."""
    row = F.col("row")
    masked_text = F.col("masked_text")
    n_chars = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
    updated_row = F.when(masked_text.isNull(), row).otherwise(
        row.withField("text", masked_text).withField("n_chars", n_chars)
    )
    return unwrap_columns(
        mask_personal_data(_wrap_original_row(docs)).select(updated_row.alias("row")),
        [],
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each one zero to three times."""
    keyed_df = with_sampling_keys(_wrap_original_row(docs)).drop("doc_id", "text")
    return unwrap_columns(apply_mix(plan_mix(keyed_df, SOURCE_WEIGHTS)), [])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its IDs and sequence position. Each copy of a repeated document is packed."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, each writing a Parquet directory that the next one reads.

    A rerun with the same ``output`` skips completed stages whose input is unchanged, so the pipeline
    resumes after an interruption and recomputes everything when a document file changes.
    If ``output`` is omitted, results go to a scratch path that is deleted on application exit.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    input_id = files.compute_fingerprint(spark.read, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not layers.is_up_to_date(spark, path, input_id):
            with layers.writing_layer(spark, path, input_id), scratch_scope(spark):
                write_parquet(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
        input_id = layers.get_last_run_id(spark, path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded ``sequences`` table used for training."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder that gets one Parquet table per stage, and the sequences",
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session("corpus-pipeline"), args.tables, args.output)
    write_parquet(
        assemble_sequences(packed_df, SEQUENCE_LENGTH), f"{args.output}/sequences"
    )


if __name__ == "__main__":
    main()
