"""Read delivered CSV files as strings, mapping values to columns by each file's own header.

Given a folder, Spark's reader applies one file's header to all the others by position, which
silently swaps columns. To avoid this, headers are validated first, files are read by position, and
each record's values are then reordered according to the header of its own file.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from chartfold.operators.csv_records import check_headers, max_record_width
from chartfold.operators.frames import union_all
from chartfold.operators.skew import fits_broadcast, look_up
from chartfold.session import map_concurrently, run_concurrently
from chartfold.sources import files
from chartfold.sources.schemas import SOURCES, Datasets, Source
from chartfold.sources.scratch import materialize

SOURCE_FILE = "source_file"
UNKNOWN_DATASET = "unknown"
# The CSV reader needs an upper bound on values per record. This headroom allows for malformed quoting.
_MAX_EXTRA_COLUMNS = 20_480


@dataclass(frozen=True)
class Drops:
    """A folder of deliveries: ``<source>.csv``, or any files under ``<source>/`` or ``dataset=<source>/``.

    ``line_sep`` is None to accept any line ending. Spark reads a multiline CSV file in a single
    task, so large deliveries of multiline sources should be split into many files.
    """

    folder: str
    line_sep: str | None = None

    def reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.option("recursiveFileLookup", "true")
        return reader.option("lineSep", self.line_sep) if self.line_sep else reader


class IngestionResult(NamedTuple):
    """The records of the accepted files, each with its ``source_file``, and the rejected files."""

    datasets: Datasets
    refused: DataFrame


def compute_drop_fingerprint(spark: SparkSession, drops: Drops) -> str:
    """Return a fingerprint that changes when any delivered file is added, removed or rewritten."""
    return files.compute_fingerprint(drops.reader(spark), drops.folder)


def _group_paths_by_dataset(
    spark: SparkSession, drops: Drops, paths: Iterable[str] | None
) -> dict[str, list[str]]:
    root = files.qualify_path(spark, drops.folder).rstrip("/") + "/"
    if paths is None:
        if not files.exists(spark, drops.folder):
            raise FileNotFoundError(f"no drop folder at {drops.folder}")
        paths = [
            root + name
            for name in files.list_child_names(spark, drops.folder)
            if not name.startswith(("_", "."))
        ]
    known_datasets = {source.name for source in SOURCES}
    grouped = defaultdict(list)
    for path in paths:
        top_level = path.removeprefix(root).split("/")[0]
        dataset = (
            top_level.removeprefix("dataset=")
            if top_level.startswith("dataset=")
            else top_level.removesuffix(".csv")
        )
        grouped[dataset if dataset in known_datasets else UNKNOWN_DATASET].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        )
    return grouped


def _read_lines(
    spark: SparkSession, drops: Drops, dataset: str, paths: list[str]
) -> DataFrame:
    lines = drops.reader(spark).schema("value string").text(paths)
    return lines.select(
        F.lit(dataset).alias("dataset"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def _is_blank_line() -> Column:
    """Match whitespace-only lines. Spark's CSV reader skips them as empty, but they count as records."""
    text = F.col("line_text")
    return (text < "!") & text.rlike(r"\A[\x00-\x20]++\z")


class _CsvLayout(NamedTuple):
    """Parsing parameters aggregated over the accepted files of one source."""

    width: int = 1
    most_values: int = 1
    has_blank_lines: bool = False
    names: Sequence[str] = ()


def _read_values(
    spark: SparkSession,
    drops: Drops,
    source: Source,
    paths: list[str],
    layout: _CsvLayout,
) -> DataFrame:
    """Read each record as its ``file_name`` and a positional ``values`` array."""
    positional_columns = [f"_{index}" for index in range(layout.width)]
    # With a column to prune, the parser pads or truncates records instead of raising on each of them.
    reader = drops.reader(spark).schema(
        ", ".join(f"{name} string" for name in [*positional_columns, "_unused"])
    )
    reader.options(
        header="true",
        mode="PERMISSIVE",
        escape=source.escape,
        multiLine=source.multiline,
    )
    records = reader.options(
        charToEscapeQuoteEscaping="\0",
        maxColumns=layout.most_values + _MAX_EXTRA_COLUMNS,
    ).csv(paths)
    values = records.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.array(*positional_columns).alias("values"),
    )
    if source.multiline or not layout.has_blank_lines:
        return values
    blank_lines = _read_lines(spark, drops, source.name, paths).filter(_is_blank_line())
    return values.union(blank_lines.select("file_name", F.array("line_text")))


def _disambiguate_column_names(headers: Sequence[str]) -> list[str]:
    """Append underscores to header names that would collide in a case-insensitive schema."""
    seen, names = {SOURCE_FILE}, []
    for name in headers:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def _map_values_to_columns(
    values: DataFrame,
    accepted: DataFrame,
    source: Source,
    layout: _CsvLayout,
    can_broadcast: bool,
) -> DataFrame:
    """Map positional values to named columns. Unnamed columns are dropped and extra named columns are kept."""
    extra_columns = sorted(set(layout.names) - {"", *source.columns})
    headers = [*source.columns, *extra_columns]
    positions = F.transform(
        F.lit(headers), lambda name: (F.array_position("cells", name) - 1).cast("int")
    )
    layouts = accepted.select("file_name", positions.alias("positions"))
    with_positions = look_up(
        values, layouts, ["file_name"], "inner", small=can_broadcast
    )
    column_exprs = [
        f"nullif(get(values, positions[{index}]), '')" for index in range(len(headers))
    ]
    return with_positions.selectExpr(*column_exprs, "file_name").toDF(
        *_disambiguate_column_names(headers), SOURCE_FILE
    )


def _infer_layouts(accepted: DataFrame) -> dict[str, _CsvLayout]:
    summaries = (
        accepted.withColumns({"width": F.size("cells"), "name": F.explode("cells")})
        .groupBy("dataset")
        .agg(
            F.max("width"),
            F.max("most_values"),
            F.bool_or("has_blank_lines"),
            F.collect_set("name"),
        )
    )
    return {dataset: _CsvLayout(*stats) for dataset, *stats in summaries.collect()}


def land(
    spark: SparkSession, drops: Drops, paths: Iterable[str] | None = None
) -> IngestionResult:
    """Validate and read all files in the drop folder, or only those listed in ``paths``.

    Short records are padded with nulls, extra values are dropped, empty values become null, and all
    other text is unchanged.
    """
    paths_by_dataset = _group_paths_by_dataset(spark, drops, paths)
    datasets = list(paths_by_dataset) or [UNKNOWN_DATASET]
    scans = map_concurrently(
        spark,
        lambda dataset: _read_lines(spark, drops, dataset, paths_by_dataset[dataset]),
        datasets,
    )
    aggregates = [
        max_record_width().alias("most_values"),
        # With collect_set among the aggregates, Spark keeps one entry per file instead of sorting all lines.
        F.array_contains(F.collect_set(_is_blank_line()), True).alias(
            "has_blank_lines"
        ),
    ]
    header_checks = materialize(check_headers(union_all(scans), *aggregates), "headers")
    accepted = header_checks.filter("accepted")
    layouts, can_broadcast = run_concurrently(
        spark,
        lambda: _infer_layouts(accepted),
        lambda: fits_broadcast(accepted.select("file_name", "cells")),
    )

    def read_source(source: Source) -> DataFrame:
        layout = layouts.get(source.name, _CsvLayout())
        values = _read_values(
            spark, drops, source, paths_by_dataset[source.name], layout
        )
        return _map_values_to_columns(values, accepted, source, layout, can_broadcast)

    rejected = header_checks.filter("NOT accepted").selectExpr(
        "dataset",
        f"file_name AS {SOURCE_FILE}",
        "header.line_text AS header",
        "missing_columns",
        "line_count",
    )
    return IngestionResult(
        Datasets(*map_concurrently(spark, read_source, SOURCES)), rejected
    )
