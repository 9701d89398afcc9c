"""Purge persons whose retention period has expired from a lake.

The erasure log is written first and is the source of truth: it holds the retained and erased row counts per
dataset and patient number. The retained Bronze rows and documents are then staged, Bronze and Gold are rewritten
from them, and Silver is rebuilt. Each step records its completion, so an interrupted purge can resume.
Deliveries and exports are outside the layers and are not modified.
"""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.fhir.resource import DOCUMENT_SCHEMA
from chartfold.functions.identifiers import patient_number
from chartfold.lake import Lake
from chartfold.operators.crosswalk import (
    attach_person,
    build_person_links,
    get_persons_for_numbers,
    get_candidate_numbers,
)
from chartfold.operators.frames import union_all
from chartfold.operators.persons import build_identities
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import fits_broadcast, look_up, salted_join
from chartfold.session import map_concurrently
from chartfold.sources import files, layers
from chartfold.sources.schemas import CROSSWALK, SOURCES, Datasets, Source
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import write_parquet

DOCUMENTS_DATASET = "gold"


def _find_expired_persons(silver: Datasets, died_before: date) -> DataFrame:
    """Return the Gold persons who died before the cutoff. Only those with such a death record are consolidated."""
    cutoff = died_before.isoformat()
    deceased_ipps = silver.patients.filter(F.col("date_deces") < cutoff).select("ipp")
    candidates = get_persons_for_numbers(
        deceased_ipps, BloomFilter(deceased_ipps).passed(silver.crosswalk)
    )
    bloom_filter = BloomFilter(get_candidate_numbers(candidates, silver.crosswalk))
    persons = build_identities(
        bloom_filter.passed(silver.patients),
        build_person_links(bloom_filter.passed(silver.crosswalk)),
    )
    return materialize(
        persons.filter(F.col("death_date") < cutoff).selectExpr(
            "patient_id", "true AS expires"
        ),
        "expired",
    )


def _find_expired_patient_ids(
    expired_persons: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the patient numbers that are linked only to expired persons."""
    candidate_ipps = materialize(
        get_candidate_numbers(expired_persons, crosswalk), "numbers"
    )
    linked_persons = attach_person(
        candidate_ipps,
        build_person_links(BloomFilter(candidate_ipps).passed(crosswalk)),
    )
    grouped = salted_join(linked_persons, expired_persons, ["patient_id"]).groupBy(
        "ipp"
    )
    return materialize(
        grouped.agg(F.expr("bool_and(expires IS TRUE) AS expires")).filter("expires"),
        "expired",
    )


def build_erasure_log(
    silver: Datasets, documents: DataFrame, died_before: date
) -> DataFrame:
    """Count ``kept_rows`` and ``erased_rows`` per ``dataset`` and patient number, for Silver and its ``documents``.

    A crosswalk row is erased with the person it points to. Any other row is erased only if all its persons are.
    """
    expired_persons = _find_expired_persons(silver, died_before)
    expired_ipps = _find_expired_patient_ids(expired_persons, silver.crosswalk)
    retained_expr = "if(expires, 0, count)"
    erased_expr = "if(expires, count, 0)"
    log_columns = [
        "ipp",
        f"{retained_expr} AS kept_rows",
        f"{erased_expr} AS erased_rows",
    ]

    def build_dataset_log(name: str, df: DataFrame) -> DataFrame:
        rows_with_ipp = df.filter("ipp IS NOT NULL")
        if name != CROSSWALK.name:
            return (
                rows_with_ipp.groupBy("ipp")
                .count()
                .join(expired_ipps, "ipp", "left")
                .selectExpr(*log_columns)
            )
        targets = rows_with_ipp.selectExpr(
            "ipp", "coalesce(ipp_principal, ipp) AS patient_id", "1L AS count"
        )
        grouped = look_up(targets, expired_persons, ["patient_id"]).groupBy("ipp")
        return grouped.agg(
            F.expr(f"sum({retained_expr}) AS kept_rows"),
            F.expr(f"sum({erased_expr}) AS erased_rows"),
        )

    dataset_logs = {
        name: build_dataset_log(name, df) for name, df in silver.by_name().items()
    }
    published = documents.selectExpr("patient_id AS ipp", "1L AS count")
    dataset_logs[DOCUMENTS_DATASET] = published.join(
        expired_persons.toDF("ipp", "expires"), "ipp", "left"
    ).selectExpr(*log_columns)
    return union_all(
        [
            df.select(F.lit(name).alias("dataset"), "*")
            for name, df in dataset_logs.items()
        ]
    )


def _exclude_erased_rows(
    df: DataFrame, join_key: Column, log: DataFrame, dataset: str
) -> DataFrame:
    """Drop rows whose ``join_key`` is logged as erased from ``dataset``. Rows that cannot match are not shuffled."""
    erased_ipps = log.filter(
        (F.col("dataset") == dataset) & (F.col("erased_rows") > 0)
    ).select("ipp")
    keyed_rows = df.select(join_key.alias("ipp"), F.struct("*").alias("row"))
    if fits_broadcast(erased_ipps):
        return look_up(
            keyed_rows, erased_ipps, ["ipp"], "left_anti", small=True
        ).select("row.*")
    bloom_filter = BloomFilter(erased_ipps)
    false_positives = salted_join(
        bloom_filter.passed(keyed_rows), erased_ipps, ["ipp"], "left_anti"
    )
    return (
        bloom_filter.rejected(keyed_rows).unionByName(false_positives).select("row.*")
    )


def filter_retained_rows(bronze: Datasets, log: DataFrame) -> Datasets:
    """Return the Bronze rows the log retains, unchanged. Rows without a valid patient number are always retained."""
    ipp = patient_number(F.col("ipp"))

    def filter_source(source: Source) -> DataFrame:
        join_key, log_dataset = ipp, source.name
        if source is CROSSWALK:
            join_key = F.when(
                ipp.isNotNull(), F.coalesce(patient_number(F.col("ipp_principal")), ipp)
            )
            log_dataset = DOCUMENTS_DATASET
        return _exclude_erased_rows(
            bronze.by_name()[source.name], join_key, log, log_dataset
        )

    return Datasets(*map_concurrently(log.sparkSession, filter_source, SOURCES))


def _resolve_purge_name(lake: Lake, died_before: date) -> str:
    """Reuse the purge name if a purge with this cutoff last wrote Bronze, or derive one from Bronze's current run."""
    prefix = f"purge-{died_before.isoformat()}"
    state = layers.read_layer_state(lake.spark, lake.bronze_folder)
    if state and (state.built_from or "").startswith(prefix):
        return state.built_from
    return f"{prefix}-{state.run_id if state else uuid.uuid4().hex}"


def _load_retained_documents(
    lake: Lake, log: DataFrame, purge_name: str, set_aside_now: bool
) -> DataFrame | None:
    """Return the documents staged by a purge, or None if none were staged with this lake's style and mappings."""
    staging_folder = f"{lake.folder}/retention/kept_gold"
    input_id = f"{purge_name} as {lake.style} with mappings {lake.mappings and lake.mappings.digest()}"
    if set_aside_now:
        with layers.writing_layer(lake.spark, staging_folder, input_id):
            write_parquet(
                _exclude_erased_rows(
                    lake.documents(), F.col("patient_id"), log, DOCUMENTS_DATASET
                ),
                f"{staging_folder}/documents",
            )
    if not layers.is_up_to_date(lake.spark, staging_folder, input_id):
        return None
    return lake.spark.read.schema(DOCUMENT_SCHEMA).parquet(
        f"{staging_folder}/documents"
    )


def purge(lake: Lake, died_before: date) -> DataFrame:
    """Erase the persons who died before the cutoff date from all three layers, and return the erasure log."""
    spark = lake.spark
    purge_name = _resolve_purge_name(lake, died_before)
    log_path = f"{lake.folder}/retention/logs/{purge_name}"
    staging_folder = f"{lake.folder}/retention/kept_bronze"
    log_exists = files.exists(spark, f"{log_path}/_SUCCESS")
    bronze_rewritten = layers.is_up_to_date(spark, lake.bronze_folder, purge_name)
    needs_staging = not bronze_rewritten and not layers.is_up_to_date(
        spark, staging_folder, purge_name
    )
    if needs_staging or not log_exists:
        # Any Gold layer built here is replaced below, so it can be compressed.
        lake.refine(gzip=not bronze_rewritten)
    if not log_exists:
        write_parquet(
            build_erasure_log(lake.silver(), lake.documents(), died_before), log_path
        )
    log = spark.read.parquet(log_path)
    documents = _load_retained_documents(
        lake, log, purge_name, set_aside_now=needs_staging
    )
    if needs_staging:
        layers.write_layer(
            filter_retained_rows(lake.bronze(), log), staging_folder, purge_name
        )
    if not bronze_rewritten:
        layers.write_layer(
            layers.read_layer(spark, staging_folder), lake.bronze_folder, purge_name
        )
    lake.refine(documents)
    return log
