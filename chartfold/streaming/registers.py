"""Per-person aggregate tables, updated incrementally from a stream of source rows.

Merging best records, address sets and opposition periods is order-independent and idempotent.
Each batch is therefore aggregated with the batch operators, merged with the stored rows for the
affected persons and upserted for those persons only. Late rows are always accepted, and no state
is held in memory between batches. Pre-aggregating by IPP before the crosswalk join also avoids
skew from catch-all IPPs, which a stream-static join would send to a single task.

Person links are computed once and stored by key, like the registers, so a batch reads only the keys it needs.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartfold.operators.addresses import build_address_lists, attached_sightings
from chartfold.operators.cleaning import clean_addresses, clean_answers, clean_patients
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.opposition import (
    merge_opposition_periods,
    opposition_periods_per_number,
)
from chartfold.operators.survivorship import (
    best_candidates,
    candidate_records,
    select_named_survivors,
)
from chartfold.sources.by_key import ByKey, LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import ADDRESSES, OPPOSITION_ANSWERS, PATIENTS
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import create_empty_table
from chartfold.streaming.job import TableStreamJob


class PersonRegisterJob(TableStreamJob):
    """Maintains per-person aggregates of a table, resolving persons through a static Silver crosswalk."""

    keys = ("patient_id",)

    def __init__(self, spark: SparkSession, folder: str, crosswalk: DataFrame):
        super().__init__(spark, folder)
        links = build_person_links(crosswalk)
        self.links = ByKey.stored_once(links, f"{folder}/static/links", "ipp")
        empty_df = self.merge(
            self.summarize(
                self.clean(create_empty_table(spark, self.table_name)), links
            )
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/register",
            empty_df.schema,
            self.keys,
            found_by="patient_id",
        )

    @staticmethod
    @abstractmethod
    def clean(df: DataFrame) -> DataFrame:
        """Clean Bronze rows into Silver rows."""

    @staticmethod
    @abstractmethod
    def summarize(df: DataFrame, links: DataFrame) -> DataFrame:
        """Compute partial aggregates from Silver rows, possibly several per person."""

    @staticmethod
    @abstractmethod
    def merge(aggregates: DataFrame) -> DataFrame:
        """Merge partial or previously merged aggregates into one per person."""

    def _news(self, batch_df: DataFrame) -> DataFrame:
        cleaned_df = self.clean(batch_df)
        return self.summarize(
            cleaned_df, self.links.find(LookupKeys(cleaned_df, "ipp"))
        ).select(*self.table.schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(self._news(batch_df), "news", self.spark)
        self.table.upsert(
            self.merge(
                updates_df.union(self.table.find(LookupKeys(updates_df, "patient_id")))
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class MasterRecords(PersonRegisterJob):
    """Maintains each person's best record. It is stored even without a name, to suppress lower-ranked named ones."""

    table_name = PATIENTS.name
    clean = staticmethod(clean_patients)
    summarize = staticmethod(candidate_records)
    merge = staticmethod(best_candidates)

    def result(self) -> DataFrame:
        return select_named_survivors(self.table.read())


class AddressLists(PersonRegisterJob):
    """Maintains each person's ordered, deduplicated address list.

    Lists are stored as one row per entry and rank, so a later duplicate can move an entry up the list.
    A batch only upserts its own rows, without reading or rewriting a catch-all person's long list.
    """

    table_name = ADDRESSES.name
    keys = ("patient_id", "entry", "rank")
    clean = staticmethod(clean_addresses)
    summarize = staticmethod(attached_sightings)

    @staticmethod
    def merge(aggregates: DataFrame) -> DataFrame:
        return aggregates.distinct()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.merge(self._news(batch_df)))

    def result(self) -> DataFrame:
        return build_address_lists(self.table.read()).withColumn(
            "address_count", F.size("address")
        )


class OppositionRegister(PersonRegisterJob):
    """Tracks persons who opted out of research, with their first and last opt-out dates. Rows are never deleted."""

    table_name = OPPOSITION_ANSWERS.name
    clean = staticmethod(clean_answers)
    summarize = staticmethod(opposition_periods_per_number)
    merge = staticmethod(merge_opposition_periods)
