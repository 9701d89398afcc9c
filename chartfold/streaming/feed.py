"""Streaming jobs that consume the patient record change feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartfold.fhir.resource import DEFAULT_STYLE, DOCUMENT_SCHEMA, DocumentStyle
from chartfold.operators.cleaning import clean_messages
from chartfold.operators.crosswalk import (
    attach_person,
    attach_person_to_rows,
    build_person_links,
)
from chartfold.operators.feed import (
    IDENTITY_TRAITS,
    delay_exceeds,
    detect_trait_changes,
)
from chartfold.operators.updates import (
    SILVER_PATIENT_SCHEMA,
    AffectedPersons,
    PatientStore,
    SilverLookup,
    open_message_quarantine,
    get_messages_without_number,
)
from chartfold.session import run_concurrently
from chartfold.sources import files
from chartfold.sources.by_key import ByKey, LookupTable, LookupKeys
from chartfold.sources.keyed_table import KeyedTable
from chartfold.sources.schemas import PATIENTS, Datasets
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import read_batches, write_batch
from chartfold.streaming.job import TableStreamJob


class FeedJob(TableStreamJob):
    """Base class for jobs that read feed message files."""

    table_name = "patient_feed"


class SilverFeed(FeedJob):
    """Appends each cleaned message once per linked person and quarantines messages without an IPP.

    A message can be redelivered at any time, so deduplication on ``message_id`` uses no watermark.
    This costs one small key per message in the on-disk state store.
    """

    def __init__(self, spark: SparkSession, folder: str, crosswalk: DataFrame):
        super().__init__(spark, folder)
        self.links = ByKey.stored_once(
            build_person_links(crosswalk), f"{folder}/static/links", "ipp"
        )

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return super().stream(reader, input_path).dropDuplicates(["message_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use the job's session, since adaptive query execution is disabled in a stateful query's session.
        messages = materialize(batch_df, "messages", self.spark)
        cleaned_df = clean_messages(messages).select(
            "message_id", "sent_at", "withdrawn", *PATIENTS.columns
        )

        def append_messages() -> None:
            linked_df = attach_person_to_rows(
                cleaned_df, self.links.find(LookupKeys(cleaned_df, "ipp"))
            )
            write_batch(
                linked_df.drop("is_deprecated"), f"{self.folder}/messages", batch_id
            )

        write_quarantine = partial(
            write_batch,
            get_messages_without_number(messages),
            f"{self.folder}/quarantine",
            batch_id,
        )
        run_concurrently(self.spark, append_messages, write_quarantine)

    def result(self) -> DataFrame:
        envelope_schema = "message_id bigint, patient_id bigint, sent_at timestamp_ntz, withdrawn boolean"
        return read_batches(
            self.spark,
            f"{self.folder}/messages",
            f"{envelope_schema}, {SILVER_PATIENT_SCHEMA}",
        )


class DocumentUpserts(FeedJob):
    """Upserts an up-to-date document or a tombstone for every person affected by the feed.

    ``silver`` is the initial snapshot, before the first message. It is written once as keyed lookup
    tables, so each batch reads only the rows for the persons it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silver: Datasets,
        style: DocumentStyle = DEFAULT_STYLE,
    ):
        super().__init__(spark, folder)
        self.style = style
        self.quarantine = open_message_quarantine(spark, f"{folder}/quarantine")
        schema = f"{DOCUMENT_SCHEMA}, deleted boolean, last_sent_at timestamp_ntz"
        self.documents = KeyedTable(
            spark, f"{folder}/documents", schema, ["patient_id"], found_by="patient_id"
        )
        self.patients = PatientStore(spark, f"{folder}/patients")
        self.silver = SilverLookup.laid_out(silver, self._store)

    def _store(self, df: DataFrame, name: str, key: str) -> LookupTable:
        if name != "patients":
            return ByKey.stored_once(df, f"{self.folder}/static/{name}", key)
        self.patients.start_from(df)
        return self.patients

    def _concerned_persons(
        self, messages: DataFrame, ipp_keys: LookupKeys
    ) -> AffectedPersons:
        last_sent_by_ipp = messages.groupBy("ipp").agg(
            F.max("sent_at").alias("sent_at")
        )
        linked_df = attach_person(
            last_sent_by_ipp, build_person_links(self.silver.crosswalk.find(ipp_keys))
        )
        return AffectedPersons(
            linked_df.groupBy("patient_id").agg(F.max("sent_at").alias("sent_at")),
            self.silver.merges,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = clean_messages(batch_df)
        ipp_keys = LookupKeys(messages, "ipp")
        affected_persons, *_ = run_concurrently(
            self.spark,
            partial(self._concerned_persons, messages, ipp_keys),
            partial(self.patients.apply, messages, ipp_keys),
            partial(self.quarantine.upsert, get_messages_without_number(batch_df)),
        )
        existing_df = self.documents.find(affected_persons.ids).select(
            "patient_id", "last_sent_at"
        )
        rebuilt_df = affected_persons.documents(self.silver, self.style).join(
            existing_df, "patient_id", "left"
        )
        metadata_columns = {
            "deleted": F.isnull("json"),
            "last_sent_at": F.greatest("last_sent_at", "sent_at"),
        }
        self.documents.upsert(rebuilt_df.withColumns(metadata_columns))

    def result(self) -> DataFrame:
        return self.documents.read()


class FeedQuality(FeedJob):
    """Maintains volume, lateness and data quality metrics for the feed by send date and site.

    Late messages still count toward the day they were sent, so the aggregation uses no watermark.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.counted = {
            "messages": F.lit(True),
            "late_messages": delay_exceeds(late_threshold),
            "withdrawals": F.col("withdrawn"),
            "bad_numbers": F.isnull("ipp"),
            "nameless": F.expr("NOT withdrawn AND coalesce(nom_naissance, '') = ''"),
            "no_birth_date": F.expr("NOT withdrawn AND date_naissance IS NULL"),
        }
        schema = ", ".join(
            [
                "sent_day date",
                "site string",
                *(f"{name} bigint" for name in self.counted),
            ]
        )
        self.report = KeyedTable(
            spark, f"{folder}/report", schema, ["sent_day", "site"]
        )

    def stream(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        derived_columns = {"sent_day": F.to_date("sent_at"), **self.counted}
        flags_df = (
            clean_messages(super().stream(reader, input_path))
            .withColumns(derived_columns)
            .select("message_id", "site", *derived_columns)
        )
        count_exprs = [F.count_if(name).alias(name) for name in self.counted]
        return (
            flags_df.dropDuplicates(["message_id"])
            .groupBy("sent_day", "site")
            .agg(*count_exprs)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.report.read()


class IdentityAlerts(FeedJob):
    """Maintains an alert for each message that changes at least ``min_traits`` identity traits of its IPP.

    Alerts are raised immediately rather than after ``max_delay``. If an out-of-order message later falls
    between two others, the comparisons are recomputed and their alerts are updated or retracted.

    The feed must be ordered by receipt time. The job tracks its own watermark (``_horizon``), the latest
    receipt time minus ``max_delay``. Messages sent before it are quarantined rather than dropped. History
    before the watermark is therefore final, so only its latest message per IPP is retained for comparison.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=24),
        min_traits: int = 2,
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.min_traits = min_traits
        self.too_late = open_message_quarantine(spark, f"{folder}/too_late")
        message_schema = "message_id bigint, ipp bigint, sent_at timestamp_ntz"
        traits_schema = ", ".join(f"{trait} string" for trait in IDENTITY_TRAITS)
        self.recent = KeyedTable(
            spark,
            f"{folder}/recent",
            f"{message_schema}, {traits_schema}",
            ["message_id"],
            found_by="ipp",
        )
        alert_schema = (
            f"{message_schema}, previous_message_id bigint, changed_traits string"
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", alert_schema, ["message_id"]
        )

    def _horizon(self, batch_id: int) -> Column:
        """Return the watermark from earlier batches. Two files alternate, so a retried batch reads the same value."""
        stored_watermark = files.read_text_file(
            self.spark, f"{self.folder}/horizons/{batch_id % 2}"
        )
        return F.lit(stored_watermark or None).cast("timestamp_ntz")

    def _advance_horizon(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark_expr = F.greatest(
            self._horizon(batch_id), F.max("received_at") - self.max_delay
        )
        (watermark,) = batch_df.select(watermark_expr.cast("string")).first()
        files.write_text_file(
            self.spark, f"{self.folder}/horizons/{(batch_id + 1) % 2}", watermark or ""
        )

    def _compare(self, messages: DataFrame, watermark: Column) -> None:
        incoming_df = messages.filter("NOT withdrawn AND ipp IS NOT NULL").select(
            *self.recent.schema.names
        )
        existing_df = self.recent.find(LookupKeys(incoming_df, "ipp"))
        changes_df = materialize(
            detect_trait_changes(
                materialize(incoming_df.unionByName(existing_df), "unsettled")
            ),
            "compared",
        )
        alert_candidates = changes_df.filter("previous_message_id IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.recent.upsert(
                changes_df, delete_where=F.col("next_sent_at") < watermark
            ),
            lambda: self.alerts.upsert(
                alert_candidates.withColumn(
                    "changed_traits", F.array_join("changed", ",")
                ),
                delete_where=F.size("changed") < self.min_traits,
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self._horizon(batch_id)
        is_late = delay_exceeds(self.max_delay) | (
            F.col("sent_at") < watermark
        ).eqNullSafe(True)
        run_concurrently(
            self.spark,
            partial(
                self._compare, clean_messages(batch_df.filter(~is_late)), watermark
            ),
            partial(self.too_late.upsert, batch_df.filter(is_late).distinct()),
            partial(self._advance_horizon, batch_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
