"""Test approximate queries against exact results."""

import math

import pytest

from chartfold.plans import quality, quality_sql
from chartfold.quality.reconciliation import ReconciliationError, check_balance
from chartfold.sources.tables import create_local_table
from tests.support import run_duckdb_query


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {
        (row["dataset"], row["column_name"]): row
        for row in run_duckdb_query(folder, quality_sql.EXACT_DISTINCT_COUNTS)
    }
    for row in quality.approx_column_distincts(spark, folder).collect():
        expected = exact_counts.pop((row.dataset, row.column_name))
        assert row.filled_rows == expected["filled_rows"]
        assert row.distinct_estimate == pytest.approx(
            expected["distinct_values"], rel=0.05
        )
    assert not exact_counts


def test_heavy_hitters_match_exact_counts(spark, folder):
    exact_counts = run_duckdb_query(folder, quality_sql.EXACT_ROWS_PER_NUMBER)
    heavy_hitters = {
        tuple(row.values())
        for row in exact_counts
        if row["row_count"] >= 0.0025 * row["numbered_rows"]
    }
    assert heavy_hitters
    assert (
        set(map(tuple, quality.approx_heavy_numbers(spark, folder).collect()))
        == heavy_hitters
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    delays_by_site = {
        row["site"]: row["delays"]
        for row in run_duckdb_query(folder, quality_sql.SORTED_DELAYS)
    }
    estimates = quality.approx_feed_delay(spark, folder).collect()
    assert len(estimates) == 3 * len(delays_by_site)
    for site, percentile, count, delay in estimates:
        min_rank = math.floor((percentile / 100 - 0.005) * count)
        max_rank = math.ceil((percentile / 100 + 0.005) * count)
        assert count == len(delays_by_site[site])
        assert delay in delays_by_site[site][max(min_rank - 1, 0) : max_rank]


def test_reconciliation_raises_on_row_count_mismatch(spark):
    schema = (
        "source_rows int, no_number_rows int, attached_rows int, unattached_rows int"
    )
    with pytest.raises(ReconciliationError):
        check_balance(create_local_table(spark, [(6, 1, 2, 3), (7, 1, 2, 3)], schema))
