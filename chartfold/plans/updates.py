"""Incremental updates to stored tables, avoiding a full rebuild.

Jobs are idempotent: a rerun on the same ``output`` reuses its initial tables and produces the same result.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.fhir.bundles import DEFAULT_PAGE_SIZE, build_transaction_bundles
from chartfold.fhir.resource import (
    DEFAULT_STYLE,
    DocumentStyle,
    build_patient_documents,
)
from chartfold.lake import Lake
from chartfold.operators import updates
from chartfold.operators.cleaning import clean_messages
from chartfold.operators.crosswalk import get_persons_for_numbers
from chartfold.operators.feed import batch_by_receipt_time, build_record_versions
from chartfold.operators.persons import consolidate
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.retention import purge
from chartfold.session import run_concurrently
from chartfold.sources import files, layers
from chartfold.sources.by_key import LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import SOURCES, Datasets
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import write_json, write_parquet, write_table_and_lines
from chartfold.streaming.replay import DEFAULT_BATCHES

_STARTING_VERSION = 1


def _initialize_store(
    silver: Datasets, root: str, style: DocumentStyle = DEFAULT_STYLE
) -> KeyedTable:
    store = updates.open_document_store(
        silver.patients.sparkSession, f"{root}/documents"
    )
    if store.version == 0:
        store.overwrite(build_patient_documents(consolidate(silver), style))
    return store


def _apply_feed_to_patients(
    patients: DataFrame,
    batches: Iterable[DataFrame],
    root: str,
    lookup_keys: LookupKeys | None = None,
) -> updates.PatientStore:
    store = updates.PatientStore(patients.sparkSession, f"{root}/patients")
    store.start_from(patients)
    for messages in batches:
        store.apply(messages, lookup_keys)
    return store


def _build_store_from_feed(
    spark: SparkSession, folder: str, root: str, style: DocumentStyle = DEFAULT_STYLE
) -> KeyedTable:
    tables = SourceTables(spark, folder)
    silver = tables.silver
    messages = clean_messages(tables.raw("patient_feed"))
    lookup = updates.SilverLookup.scanning(silver)
    lookup_keys = LookupKeys(messages, "ipp")
    is_first_run = not files.exists(spark, f"{root}/patients")
    patient_store, affected_persons = run_concurrently(
        spark,
        lambda: _apply_feed_to_patients(silver.patients, [messages], root, lookup_keys),
        lambda: updates.AffectedPersons(
            get_persons_for_numbers(lookup_keys.keys.toDF("ipp"), silver.crosswalk),
            lookup.merges,
        ),
    )
    # Reuse records written by this run to avoid cleaning them again. Those from an earlier run may differ.
    records = (
        patient_store.records(as_of=_STARTING_VERSION)
        if is_first_run
        else silver.patients
    )
    store = _initialize_store(silver._replace(patients=records), root, style)
    affected_persons.refresh(store, lookup._replace(patients=patient_store), style)
    return store


def silver_feed_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the feed into the Silver patients table in batches and return the final records.

    The latest message by send time replaces or deletes all records for its patient number, regardless
    of arrival order. Messages without a parseable patient number are quarantined.
    """
    tables = SourceTables(spark, folder)
    root = output_path(spark, output, "fed")
    feed = tables.raw("patient_feed")
    patient_store, _ = run_concurrently(
        spark,
        lambda: _apply_feed_to_patients(
            tables.patients, batch_by_receipt_time(clean_messages(feed), batches), root
        ),
        lambda: updates.open_message_quarantine(spark, f"{root}/quarantine").upsert(
            updates.get_messages_without_number(feed)
        ),
    )
    return patient_store.records()


def gold_incremental_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the document store, rebuilding documents only for the affected persons.

    Returns all documents in the store, which match a full run on the updated records.
    """
    return _build_store_from_feed(
        spark, folder, output_path(spark, output, "fed")
    ).read()


def gold_change_set(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents that an API must create, update or delete once the feed is applied.

    Updates list the modified fields in ``changed_members``. Unchanged documents are omitted.
    """
    root = output_path(spark, output, "fed")
    changes = updates.get_changes_since(
        _build_store_from_feed(spark, folder, root), _STARTING_VERSION
    )
    return write_json(changes, f"{root}/change_set")


def fhir_change_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Export the feed's changes as transaction Bundles that can be posted to sync a FHIR server.

    Address lines are serialized as arrays, as FHIR servers require. Each run on the same ``output`` adds
    a numbered folder under ``transactions/deliveries`` with the changes since the previous delivery; post
    them in order. No new folder is added if nothing has changed. Returns the latest delivery.
    """
    root = output_path(spark, output, "transactions")
    store = _build_store_from_feed(
        spark, folder, root, DocumentStyle(line_as_list=True)
    )
    deliveries = files.list_child_names(spark, f"{root}/deliveries")
    completed = [
        name
        for name in deliveries
        if files.exists(spark, f"{root}/deliveries/{name}/lines/_SUCCESS")
    ]
    last_delivery = max(completed, default=None)
    changes = materialize(
        updates.get_changes_since(store, int(last_delivery or _STARTING_VERSION)),
        "changes",
    )
    if last_delivery and changes.isEmpty():
        return spark.read.parquet(f"{root}/deliveries/{last_delivery}/table")
    return write_table_and_lines(
        build_transaction_bundles(changes, page_size),
        f"{root}/deliveries/{store.version:08d}",
    )


def crosswalk_remerge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: date = date(2024, 1, 1),
) -> DataFrame:
    """Apply merges dated on or after ``cut_off`` to previously stored documents and return the changes.

    When a merge deletes a person, ``replaced_by`` identifies the surviving person.
    """
    silver = SourceTables(spark, folder).silver
    root = output_path(spark, output, "remerged")
    crosswalk = silver.crosswalk
    is_new = (F.col("date_modification") >= cut_off.isoformat()).eqNullSafe(True)
    lookup = updates.SilverLookup.scanning(silver)
    persons = updates.find_persons_affected_by_merges(
        crosswalk.filter(is_new), crosswalk
    )
    store, affected_persons = run_concurrently(
        spark,
        lambda: _initialize_store(
            silver._replace(crosswalk=crosswalk.filter(~is_new)), root
        ),
        lambda: updates.AffectedPersons(persons, lookup.merges),
    )
    affected_persons.refresh(store, lookup)
    changes = materialize(
        updates.get_changes_since(store, _STARTING_VERSION).drop("changed_members"),
        "changes",
    )
    return updates.with_successors(changes, store, crosswalk).select(
        "patient_id", "change_kind", "replaced_by", "json"
    )


def patient_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history for each patient number from the feed.

    Consecutive messages with identical values collapse into one version. A withdrawal is a version with
    null values, and the current version has a null ``valid_to``.
    """
    versions = build_record_versions(
        clean_messages(SourceTables(spark, folder).raw("patient_feed"))
    )
    return write_parquet(
        versions, output_path(spark, output, "history/patient_versions")
    )


def retention_purge_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    died_before: date = date(2015, 1, 1),
) -> DataFrame:
    """Purge persons with a death date earlier than ``died_before`` from Bronze, Silver and Gold.

    ``output`` is the lake to purge. If it has no Bronze layer yet, one is copied from the source tables,
    which are never modified. Rows shared with a retained person are kept, so other documents are unchanged.
    Returns retained and erased row counts per dataset and patient number, and per document under ``gold``.
    """
    lake = Lake(spark, output_path(spark, output))
    state = layers.read_layer_state(spark, lake.bronze_folder)
    origin = f"the tables in {folder}"
    if (
        not files.exists(spark, lake.bronze_folder)
        or state
        and state.built_from == origin
        and not state.finished
    ):
        tables = Datasets(
            *[SourceTables(spark, folder).raw(source.name) for source in SOURCES]
        )
        layers.write_layer(tables, lake.bronze_folder, origin)
    return purge(lake, died_before)
