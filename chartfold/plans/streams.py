"""Backfills of the streaming jobs, replaying the stored tables in several batches.

Each plan returns the contents of its job's tables after the last batch. To run a job on a live folder,
use its class in ``chartfold.streaming`` or the ``stream`` command.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chartfold.operators.csv_records import FILE_KEY
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.sources.line_archive import LINE_SEP, with_archived_name
from chartfold.streaming.feed import (
    DocumentUpserts,
    FeedQuality,
    IdentityAlerts,
    SilverFeed,
)
from chartfold.streaming.job import TableStreamJob
from chartfold.streaming.lake import LiveLake
from chartfold.streaming.landing import FileLanding
from chartfold.streaming.registers import (
    AddressLists,
    MasterRecords,
    OppositionRegister,
    PersonRegisterJob,
)
from chartfold.streaming.replay import (
    replay_archive,
    replay_feed_in_order,
    replay_table,
)


def _replay(job: TableStreamJob, folder: str) -> DataFrame:
    return replay_table(job, SourceTables(job.spark, folder).path(job.table_name))


def _replay_register(
    kind: type[PersonRegisterJob], spark: SparkSession, folder: str, root: str
) -> DataFrame:
    return _replay(kind(spark, root, SourceTables(spark, folder).crosswalk), folder)


def stream_bronze_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files into Bronze as they arrive and return record, null and character counts per file."""
    lines = SourceTables(spark, folder).csv_lines
    job = FileLanding(spark, output_path(spark, output, "streams/landing"), LINE_SEP)
    file_stats = with_archived_name(replay_archive(job, lines), lines)
    metric_columns = ("record_count", "null_values", "char_count")
    return (
        file_stats.groupBy(*FILE_KEY)
        .sum(*metric_columns)
        .toDF(*FILE_KEY, *metric_columns)
    )


def stream_lake_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the Patient documents as CSV files arrive from all four sources, and return the documents.

    After each batch they match a full run on the files received so far, so late-arriving opt-outs,
    addresses and merges are still applied to the affected documents.
    """
    job = LiveLake(spark, output_path(spark, output, "streams/lake"), LINE_SEP)
    return replay_archive(job, SourceTables(spark, folder).csv_lines)


def stream_master_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each person's master record from a stream of patient rows.

    After the last batch the table matches ``gold_master_records``, regardless of arrival order.
    """
    return _replay_register(
        MasterRecords,
        spark,
        folder,
        output_path(spark, output, "streams/master_records"),
    )


def stream_addresses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each person's ordered list of distinct addresses from a stream of address rows."""
    return _replay_register(
        AddressLists, spark, folder, output_path(spark, output, "streams/addresses")
    )


def stream_opposition(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the register of persons who opted out of research from a stream of answers."""
    return _replay_register(
        OppositionRegister,
        spark,
        folder,
        output_path(spark, output, "streams/opposition"),
    )


def stream_silver_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean incoming feed messages, deduplicate redeliveries and link each message to its person."""
    job = SilverFeed(
        spark,
        output_path(spark, output, "streams/silver_feed"),
        SourceTables(spark, folder).crosswalk,
    )
    return _replay(job, folder)


def stream_fhir_upserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert Patient documents and tombstones from the feed into a table that an API can read.

    Returns one row per person affected by the feed, with the send time of their latest message.
    """
    job = DocumentUpserts(
        spark,
        output_path(spark, output, "streams/documents"),
        SourceTables(spark, folder).silver,
    )
    return _replay(job, folder)


def stream_feed_quality(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    late_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Monitor feed volume, late arrivals and data quality issues per site and day.

    Each message is counted once, on its send date. It is late if its delivery delay exceeds ``late_after``.
    """
    job = FeedQuality(
        spark, output_path(spark, output, "streams/feed_quality"), late_after
    )
    return _replay(job, folder)


def stream_identity_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_delay: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Emit an alert when a message overwrites a patient's identity, e.g. when a clerk edits the wrong chart.

    An alert fires when at least two of birth date, birth name and sex differ from the previous message
    for the same patient number. Messages delayed by more than ``max_delay`` are excluded.
    """
    job = IdentityAlerts(
        spark, output_path(spark, output, "streams/identity_alerts"), max_delay
    )
    return replay_feed_in_order(job, SourceTables(spark, folder).raw("patient_feed"))
