"""Process the patient record change feed.

A message replaces or withdraws all records of its patient number. Messages apply in the order they
were sent, with ``message_id`` as the tiebreaker, regardless of out-of-order or duplicate delivery.
Unless noted otherwise, functions expect messages cleaned by ``clean_messages``.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.dates import seconds_between
from chartfold.functions.text import labels_where
from chartfold.operators.ordering import (
    first_per_key,
    sequence_across_tasks,
    sequence_in_task,
)
from chartfold.operators.skew import find_hot_keys
from chartfold.sources.schemas import PATIENTS

SENDING_ORDER = ("sent_at", "message_id")
RECORD_VALUE_COLUMNS = tuple(name for name in PATIENTS.columns if name != "ipp")
IDENTITY_TRAITS = ("date_naissance", "nom_naissance", "sexe")


def delay_seconds() -> Column:
    """Return a message's delivery delay in seconds. Clock skew can make it negative."""
    return seconds_between(F.col("sent_at"), F.col("received_at"))


def delay_exceeds(threshold: timedelta) -> Column:
    """Return whether a message's delivery delay exceeds ``threshold``."""
    return delay_seconds() > threshold.total_seconds()


def batch_by_receipt_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split raw or cleaned messages into batches covering equal ``received_at`` intervals.

    The split is deterministic, so a job that stopped between batches can resume with the next one.
    """
    min_ts = F.min("received_at")
    max_ts = F.max("received_at")
    start_times = [
        (min_ts + (max_ts - min_ts) * (index / num_batches)).cast("string")
        for index in range(num_batches)
    ]
    lower_bounds = [
        F.col("received_at") >= F.lit(start).cast("timestamp_ntz")
        for start in feed.agg(*start_times).first()
    ]
    return [
        feed.filter(bound & ~next_bound)
        for bound, next_bound in zip(lower_bounds, [*lower_bounds[1:], F.lit(False)])
    ]


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently sent message for each patient number."""
    return first_per_key(
        messages.filter("ipp IS NOT NULL"),
        ["ipp"],
        [F.desc(name) for name in SENDING_ORDER],
    )


def _transform_in_sending_order(
    messages: DataFrame, transform: Callable[[DataFrame, Callable], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, sequence_fn)`` to deduplicated messages, sequencing hot keys across tasks."""
    keyed_messages = messages.filter("ipp IS NOT NULL")
    return find_hot_keys(keyed_messages, ["ipp"]).split(
        keyed_messages,
        usual=lambda df: transform(
            df.repartition("ipp").dropDuplicates(["ipp", "message_id"]),
            sequence_in_task,
        ),
        hot=lambda df: transform(
            df.dropDuplicates(["message_id"]), sequence_across_tasks
        ),
    )


def build_record_versions(messages: DataFrame) -> DataFrame:
    """Build each patient number's SCD Type 2 history: one row per run of consecutive messages with the same state."""
    value_cols = [
        F.when(~F.col("withdrawn"), F.col(name)).alias(name)
        for name in RECORD_VALUE_COLUMNS
    ]
    states = messages.select(
        "ipp", *SENDING_ORDER, F.struct("withdrawn", *value_cols).alias("state")
    )

    def build_versions(df: DataFrame, sequence_fn: Callable) -> DataFrame:
        # Each version is represented by its last message, whose lead gives the next version's start time.
        lead_cols = {"next_state": ("state", 1), "valid_to": ("sent_at", 1)}
        boundaries = (
            sequence_fn(df, ["ipp"], SENDING_ORDER, lead_cols)
            .selectExpr(
                "ipp",
                """stack(2, if(position = 1, 0L, NULL), sent_at, NULL,
                            if(state <=> next_state, NULL, position), valid_to, state)
                   AS (messages_so_far, valid_to, state)""",
            )
            .filter("messages_so_far IS NOT NULL")
        )
        # The sentinel boundary at zero messages represents the period before the first version.
        lag_cols = {
            "messages_before": ("messages_so_far", -1),
            "valid_from": ("valid_to", -1),
        }
        return sequence_fn(boundaries, ["ipp"], ["messages_so_far"], lag_cols).filter(
            "position > 1"
        )

    return _transform_in_sending_order(states, build_versions).selectExpr(
        "ipp",
        "int(position - 1) AS version_no",
        "valid_from",
        "valid_to",
        "messages_so_far - messages_before AS message_count",
        "state.*",
    )


def detect_trait_changes(messages: DataFrame) -> DataFrame:
    """Compare each message with the previous one sent for the same patient number.

    Adds ``previous_message_id``, ``next_sent_at`` and the list of traits that ``changed``. A trait
    counts as changed only if both its old and new values are non-null.
    """
    identities = messages.select(
        "ipp", *SENDING_ORDER, F.struct("message_id", *IDENTITY_TRAITS).alias("now")
    )
    offset_cols = {"before": ("now", -1), "next_sent_at": ("sent_at", 1)}
    paired = _transform_in_sending_order(
        identities,
        lambda df, sequence_fn: sequence_fn(df, ["ipp"], SENDING_ORDER, offset_cols),
    )
    changed_traits = labels_where(
        {
            trait: F.col(f"now.{trait}") != F.col(f"before.{trait}")
            for trait in IDENTITY_TRAITS
        }
    )
    previous_id = F.col("before.message_id").alias("previous_message_id")
    return paired.select(
        "ipp",
        "sent_at",
        "now.*",
        previous_id,
        "next_sent_at",
        changed_traits.alias("changed"),
    )
