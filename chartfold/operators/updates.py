"""Incremental updates to stored patients and documents, limited to the rows a change affects.

Every step is idempotent, so an interrupted run can simply be rerun.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.fhir.resource import (
    DEFAULT_STYLE,
    DOCUMENT_SCHEMA,
    DocumentStyle,
    build_patient_documents,
)
from chartfold.functions.identifiers import patient_number
from chartfold.operators.crosswalk import (
    attach_person,
    get_declared_merges,
    build_person_links,
    get_persons_for_numbers,
)
from chartfold.operators.feed import get_latest_messages
from chartfold.operators.persons import consolidate_selection
from chartfold.operators.skew import salted_join
from chartfold.session import run_concurrently
from chartfold.sources.by_key import ByKey, LookupTable, LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import PATIENTS, TABLE_SCHEMAS, Datasets
from chartfold.sources.scratch import materialize

SILVER_PATIENT_SCHEMA = """
    ipp bigint, nom_naissance string, nom_usuel string, prenoms array<string>,
    date_naissance string, sexe string, date_deces string, date_fin_validite string
"""


class PatientStore:
    """Silver patient table updated incrementally from the change feed.

    The latest message for each patient number is retained, with withdrawals kept as tombstones, so that
    a late-arriving older message can neither overwrite nor restore the record.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SILVER_PATIENT_SCHEMA}, message_id bigint, sent_at timestamp_ntz, withdrawn boolean"
        self.table = KeyedTable(spark, path, schema, ["ipp"], found_by="ipp")

    def start_from(self, patients: DataFrame) -> None:
        """Load the initial snapshot, unless the store is already initialized."""
        if self.table.version == 0:
            feed_defaults = [
                "bigint(NULL) AS message_id",
                "CAST(NULL AS timestamp_ntz) AS sent_at",
                "false AS withdrawn",
            ]
            self.table.overwrite(patients.selectExpr(*PATIENTS.columns, *feed_defaults))

    def apply(self, messages: DataFrame, keys: LookupKeys | None = None) -> None:
        """Upsert the latest message per patient number, from the cleaned batch and those stored for ``keys``."""
        existing = self.table.find(keys or LookupKeys(messages, "ipp")).filter(
            "message_id IS NOT NULL"
        )
        self.table.upsert(
            get_latest_messages(messages.select(*existing.columns).union(existing))
        )

    def find(self, keys: LookupKeys) -> DataFrame:
        """Return the current records for the given patient numbers."""
        return self.table.find(keys).filter("NOT withdrawn")

    def records(self, as_of: int | None = None) -> DataFrame:
        """Return the current records, or those at version ``as_of``, with their source ``message_id``, if any."""
        return (
            self.table.read(as_of=as_of)
            .filter("NOT withdrawn")
            .drop("sent_at", "withdrawn")
        )


def open_document_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of Patient documents, keyed by ``patient_id``."""
    return KeyedTable(spark, path, DOCUMENT_SCHEMA, ["patient_id"])


def open_message_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Open the quarantine table of raw feed messages, keyed by ``message_id``."""
    return KeyedTable(spark, path, TABLE_SCHEMAS["patient_feed"], ["message_id"])


def get_messages_without_number(feed: DataFrame) -> DataFrame:
    """Return the distinct raw messages whose patient number is missing or unparseable."""
    return feed.filter(patient_number(F.col("ipp")).isNull()).distinct()


class SilverLookup(NamedTuple):
    """Lookup tables for the four Silver datasets, keyed by patient number, and ``merges``, keyed by principal."""

    patients: LookupTable
    addresses: LookupTable
    crosswalk: LookupTable
    answers: LookupTable
    merges: LookupTable

    @classmethod
    def laid_out(
        cls,
        silver: Datasets,
        build_lookup: Callable[[DataFrame, str, str], LookupTable],
    ) -> "SilverLookup":
        """Build the lookup tables by calling ``build_lookup`` with each table's DataFrame, name and key column."""
        tables = zip(
            [*silver, get_declared_merges(silver.crosswalk)],
            cls._fields,
            ["ipp"] * 4 + ["ipp_principal"],
        )
        return cls(
            *run_concurrently(
                silver.patients.sparkSession,
                *[partial(build_lookup, *table) for table in tables],
            )
        )

    @classmethod
    def scanning(cls, silver: Datasets) -> "SilverLookup":
        """Scan the datasets in place, for a one-off lookup that does not justify rewriting them by key."""
        return cls.laid_out(silver, lambda df, name, key: ByKey(df, key))


class AffectedPersons:
    """The persons affected by a change, one row each, and the patient numbers that may map to them."""

    def __init__(self, persons: DataFrame, merges: LookupTable):
        self.persons = materialize(persons, "persons")
        self.ids = LookupKeys(self.persons, "patient_id")
        numbers = (
            merges.find(self.ids).select("ipp").union(self.persons.select("patient_id"))
        )
        self.numbers = LookupKeys(numbers, "ipp")

    def documents(
        self, silver: SilverLookup, style: DocumentStyle = DEFAULT_STYLE
    ) -> DataFrame:
        """Add each person's ``json`` document as a full refresh would build it, or null if they have none.

        The datasets are filtered to these persons' patient numbers before any aggregation.
        """
        filtered_silver = Datasets(
            *[getattr(silver, name).find(self.numbers) for name in Datasets._fields]
        )
        # Force a sort-merge join: Spark estimates size from the much smaller source files and would broadcast the documents.
        documents = build_patient_documents(
            consolidate_selection(filtered_silver), style
        ).hint("merge")
        return self.persons.join(documents, "patient_id", "left")

    def refresh(
        self,
        store: KeyedTable,
        silver: SilverLookup,
        style: DocumentStyle = DEFAULT_STYLE,
    ) -> None:
        """Upsert or delete the stored documents of the affected persons."""
        store.upsert(self.documents(silver, style), delete_where=F.isnull("json"))


def find_persons_affected_by_merges(
    new_rows: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the persons that new crosswalk rows may affect.

    This includes every person linked to the rows' patient numbers, and the numbers themselves, because
    a number without a crosswalk row is treated as its own person.
    """
    numbers = new_rows.select("ipp").dropna()
    return get_persons_for_numbers(numbers, crosswalk).union(numbers).distinct()


def compare_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two document snapshots into create, update and delete changes.

    ``changed_members`` lists the top-level JSON members that differ in an updated document.
    """
    joined = before.selectExpr("patient_id", "json AS old_json").join(
        after, "patient_id", "full"
    )
    parsed = joined.filter("old_json IS DISTINCT FROM json").selectExpr(
        "*",
        "from_json(old_json, 'map<string,string>') AS old",
        "from_json(json, 'map<string,string>') AS new",
    )
    changed_keys = F.filter(
        F.array_union(F.map_keys("old"), F.map_keys("new")),
        lambda key: ~F.try_element_at("old", key).eqNullSafe(
            F.try_element_at("new", key)
        ),
    )
    change_kind = (
        F.when(F.isnull("old_json"), "create")
        .when(F.isnull("json"), "delete")
        .otherwise("update")
    )
    changed_members = F.array_join(F.sort_array(changed_keys), ",").alias(
        "changed_members"
    )
    return parsed.select(
        "patient_id", change_kind.alias("change_kind"), changed_members, "json"
    )


def get_changes_since(store: KeyedTable, version: int) -> DataFrame:
    """Diff ``version`` against the current store with ``compare_documents``, reading only the keys written since."""
    changed_keys = store.keys_changed_since(version)
    return compare_documents(
        store.read(changed_keys, as_of=version), store.rows_changed_since(version)
    )


def with_successors(
    changes: DataFrame, store: KeyedTable, crosswalk: DataFrame
) -> DataFrame:
    """Add ``replaced_by`` to deletions: the lowest ``patient_id`` the number now maps to that has a document."""
    deleted = changes.filter("change_kind = 'delete'").selectExpr("patient_id AS ipp")
    candidates = attach_person(deleted, build_person_links(crosswalk, only=deleted))
    published = salted_join(
        candidates, store.read().select("patient_id"), ["patient_id"], "inner"
    )
    successors = published.groupBy("ipp").agg(F.min("patient_id"))
    return changes.join(
        successors.toDF("patient_id", "replaced_by"), "patient_id", "left"
    )
