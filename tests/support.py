"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chartfold.operators.skew import HOT_ROWS_SETTING
from chartfold.sources.schemas import TABLE_SCHEMAS

FEED_START = datetime(2025, 3, 29)
LOW_SKEW_THRESHOLD_SETTINGS = {HOT_ROWS_SETTING: "12"}
NO_BROADCAST_OR_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow source table from dicts or tuples, filling missing fields with null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables) -> str:
    """Write every source table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def record(
    ipp, name="Vidal", given=None, born=None, sex=None, died=None, until=None
) -> tuple:
    """Build a row for the ``patients`` table."""
    return str(ipp), name, None, given, born, sex, died, until


def make_message(
    message_id: int, ipp: str | None, hour: float, delay: float = 0, **values
) -> dict:
    """Build a feed message sent ``hour`` hours after ``FEED_START`` and received ``delay`` hours later."""
    sent_at = FEED_START + timedelta(hours=hour)
    return dict(
        message_id=message_id,
        ipp=ipp,
        sent_at=sent_at,
        received_at=sent_at + timedelta(hours=delay),
        **values,
    )


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the source tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns with nulls first."""
    return [tuple(row.values()) for row in dicts(rows.orderBy(*rows.columns))]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with the same column names and column order."""
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    differences = {
        "unexpected": list(actual - expected)[:3],
        "missing": list(expected - actual)[:3],
    }
    assert not any(differences.values()), differences


def read_text_lines(folder: Path) -> list[str]:
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")
        if line
    ]


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def task_metrics(spark, folder: Path):
    """Yield a dict of the block's task metrics by stage ID, populated from an event log when the block exits."""
    folder.mkdir()
    context = spark._jsc.sc()
    jvm = spark._jvm
    stage_metrics = defaultdict(list)
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield stage_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for event in map(json.loads, event_log):
            if "Task Metrics" in event:
                stage_metrics[event["Stage ID"]].append(event["Task Metrics"])


def count_scanned_rows(stage_metrics: dict[int, list]) -> int:
    return sum(
        task["Input Metrics"]["Records Read"]
        for tasks in stage_metrics.values()
        for task in tasks
    )


def count_shuffled_rows(stage_metrics: dict[int, list]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for tasks in stage_metrics.values()
        for task in tasks
    )


def get_max_shuffle_rows_per_task(stage_metrics: dict[int, list]) -> int:
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for tasks in stage_metrics.values()
        for task in tasks
    )
