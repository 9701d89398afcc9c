"""Parse CSV headers and records from a DataFrame of text lines.

*Lines* have the columns ``dataset``, ``file_name``, ``block``, ``line_id`` and ``line_text``. A
block is a bounded range of consecutive lines, and a file is ordered by block, then line id.
Work is partitioned by block, so it scales to files of any length.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartfold.functions.csv_text import (
    ends_inside_quotes,
    split_record,
    extract_raw_fields,
)
from chartfold.operators.skew import look_up
from chartfold.sources.schemas import SOURCES
from chartfold.sources.scratch import materialize

FILE_KEY = ("dataset", "file_name")
LINE_COLUMNS = (*FILE_KEY, "block", "line_id", "line_text")


def _by_escape_style(build_expr) -> Column:
    """Return ``build_expr(escape)`` for the quote escape character of the row's dataset."""
    double_quote_datasets = [source.name for source in SOURCES if source.escape == '"']
    return F.when(
        F.col("dataset").isin(double_quote_datasets), build_expr('"')
    ).otherwise(build_expr("\\"))


def is_multiline() -> Column:
    """Return whether the row's dataset allows multiline records."""
    return F.col("dataset").isin(
        [source.name for source in SOURCES if source.multiline]
    )


def max_record_width() -> Column:
    """Aggregate a file's lines to an upper bound on the number of fields per record.

    A record consists of any number of lines that may end inside quotes, followed by one final line.
    """
    text = F.col("line_text")
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    ends_inside = _by_escape_style(
        lambda escape: ends_inside_quotes(text, escape)
        | ends_inside_quotes(text, escape, True)
    )
    return (
        F.max(comma_count)
        + F.sum(
            F.when(
                is_multiline() & text.contains('"') & ends_inside, comma_count
            ).otherwise(0)
        )
        + 1
    )


def check_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's header ``cells``, their differences from the source schema and any extra aggregates.

    A file is ``accepted`` if its dataset is known and its header names each column exactly once.
    A leading byte-order mark is stripped from the header.
    """
    files = lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.min(F.struct("block", "line_id", "line_text")).alias("header"),
        *extra_aggs,
    )
    expected_cols = [
        F.when(F.col("dataset") == source.name, F.lit(list(source.columns)))
        for source in SOURCES
    ]
    header = F.ltrim("header.line_text", F.lit("\N{BYTE ORDER MARK}"))
    parsed_headers = files.withColumns(
        {
            "cells": _by_escape_style(lambda escape: split_record(header, escape)),
            "expected": F.coalesce(*expected_cols, F.array()),
        }
    )
    return parsed_headers.selectExpr(
        "* EXCEPT (expected)",
        "size(filter(cells, cell -> cell = '')) AS unnamed_cells",
        "array_join(array_except(expected, cells), ',') AS missing_columns",
        "array_join(filter(cells, cell -> cell != '' AND NOT array_contains(expected, cell)), ',') AS extra_columns",
        "array_intersect(cells, expected) != array_intersect(expected, cells) AS reordered",
        "size(expected) > 0 AND forall(expected, name -> size(filter(cells, cell -> cell = name)) = 1) AS accepted",
    )


def _accumulate_quoting_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quoting state transition with the cumulative transition up to that row.

    A transition says whether a quote is open at the end when starting ``from_outside`` or
    ``from_inside`` quotes. Each row therefore sets, toggles or preserves the state, and the
    cumulative state is the last one set, with all later toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = F.expr("count_if(from_outside AND NOT from_inside)").over(
        running_window
    )
    last_set_state = F.last(
        F.expr("if(from_outside = from_inside, from_outside != flipped, NULL)"),
        ignorenulls=True,
    )
    return (
        df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("fixed", last_set_state.over(running_window))
        .withColumn("from_outside", F.expr("coalesce(fixed, false) != flipped"))
        .withColumn("from_inside", F.expr("coalesce(fixed, true) != flipped"))
    )


def _with_quoting_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``starts_inside`` and ``ends_inside`` a quoted field."""
    text = F.col("line_text")
    block_window = Window.partitionBy(*FILE_KEY, "block").orderBy("line_id")
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    transitions = {
        "from_outside": _by_escape_style(
            lambda escape: ends_inside_quotes(text, escape)
        ),
        "from_inside": _by_escape_style(
            lambda escape: ends_inside_quotes(text, escape, starts_inside=True)
        ),
    }
    scanned = _accumulate_quoting_state(
        lines.repartition(*FILE_KEY, "block").withColumns(transitions), block_window
    )
    blocks = scanned.groupBy(*FILE_KEY, "block").agg(
        *[F.max_by(name, "line_id").alias(name) for name in transitions]
    )
    block_start_states = _accumulate_quoting_state(blocks, file_window).select(
        *FILE_KEY,
        "block",
        F.lag("from_outside", default=False).over(file_window).alias("enters_inside"),
    )
    return (
        scanned.join(block_start_states, [*FILE_KEY, "block"])
        .withColumn(
            "ends_inside", F.expr("if(enters_inside, from_inside, from_outside)")
        )
        .withColumn(
            "starts_inside",
            F.coalesce(F.lag("ends_inside").over(block_window), "enters_inside"),
        )
    )


def _concat_record_fragments(fragments: DataFrame, scope: Column) -> DataFrame:
    """Concatenate the consecutive fragments of each record within one file and scope."""
    record_no = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy(*FILE_KEY, "scope").orderBy("block", "line_id")
    )
    fragment = F.struct("block", "line_id", "line_text", "starts_inside", "ends_inside")
    return (
        fragments.withColumn("scope", scope)
        .withColumn("record_no", record_no)
        .groupBy(*FILE_KEY, "scope", "record_no")
        .agg(F.sort_array(F.collect_list(fragment)).alias("pieces"))
        .selectExpr(
            *FILE_KEY,
            *[
                f"pieces[0].{name} AS {name}"
                for name in ("block", "line_id", "starts_inside")
            ],
            "element_at(pieces, -1).ends_inside AS ends_inside",
            r"array_join(pieces.line_text, '\n') AS line_text",
        )
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, concatenating its lines with line feeds and keeping the first line's id."""
    flagged = _with_quoting_state(lines.filter(is_multiline()))
    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    block_records = _concat_record_fragments(
        flagged.filter(is_fragment), scope=F.col("block")
    )
    # At most two fragments per block remain incomplete, and only these share the file-wide scope.
    multiline = _concat_record_fragments(
        block_records, scope=F.when(~is_fragment, F.col("block"))
    )
    single_line = (
        lines.filter(~is_multiline())
        .select(*LINE_COLUMNS)
        .union(flagged.filter(~is_fragment).select(*LINE_COLUMNS))
    )
    return single_line.union(multiline.select(*LINE_COLUMNS))


def find_ragged_records(lines: DataFrame) -> DataFrame:
    """Find records in accepted files whose field count differs from the header's."""
    headers = materialize(
        check_headers(lines)
        .filter("accepted")
        .select(*FILE_KEY, F.size("cells").alias("header_cells")),
        "headers",
    )
    fields = _by_escape_style(
        lambda escape: extract_raw_fields(F.col("line_text"), escape)
    )
    return (
        look_up(
            assemble_records(lines).filter("line_text != ''"),
            headers,
            FILE_KEY,
            "inner",
        )
        .withColumn("value_count", F.size(fields))
        .filter("value_count != header_cells")
        .selectExpr(
            "line_id",
            *FILE_KEY,
            "header_cells",
            "value_count",
            "line_text AS record_text",
        )
    )
