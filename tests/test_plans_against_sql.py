"""Compare every plan that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartfold.cli import PLANS
from chartfold.plans import (
    bronze,
    bronze_sql,
    exchange,
    exchange_sql,
    gold,
    gold_sql,
    matching,
    matching_sql,
    merges,
    merges_sql,
    quality,
    quality_sql,
    research,
    research_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.support import (
    LOW_SKEW_THRESHOLD_SETTINGS,
    assert_same_rows,
    dicts,
    settings,
    run_duckdb_query,
    write_tables,
)

SQL_BY_PLAN = {
    bronze.bronze_job: bronze_sql.LANDED_RECORDS,
    bronze.csv_to_fhir_job: bronze_sql.DOCUMENTS_FROM_CSV,
    bronze.csv_header_check: bronze_sql.HEADER_CHECKS,
    bronze.csv_ragged_records: bronze_sql.RAGGED_RECORDS,
    silver.silver_job: silver_sql.ROW_COUNT_PROFILE,
    silver.silver_patients: silver_sql.CLEAN_PATIENTS,
    silver.silver_addresses: silver_sql.CLEAN_ADDRESSES,
    silver.silver_ipp: silver_sql.CLEAN_CROSSWALK,
    silver.silver_opposition: silver_sql.CLEAN_ANSWERS,
    silver.mapping_table_codes: silver_sql.MAPPED_CODES,
    silver.mapping_change_impact: silver_sql.MAPPING_IMPACT,
    gold.gold_job: gold_sql.DOCUMENTS,
    gold.gold_mapped_job: gold_sql.MAPPED_DOCUMENTS,
    gold.ipp_resolution: gold_sql.RESOLVED_NUMBERS,
    gold.gold_master_records: gold_sql.MASTER_RECORDS,
    gold.survivorship_lineage: gold_sql.LINEAGE,
    gold.gold_addresses: gold_sql.ADDRESS_ENTRIES,
    gold.gold_opposition: gold_sql.OPPOSITION_FLAGS,
    gold.gold_persons: gold_sql.PERSONS,
    gold.gold_telecoms: gold_sql.TELECOMS,
    gold.gold_identifiers: gold_sql.IDENTIFIERS,
    gold.address_near_duplicates: gold_sql.NEAR_DUPLICATE_ADDRESSES,
    exchange.fhir_extended_job: exchange_sql.EXTENDED_DOCUMENTS,
    exchange.fhir_search_index: exchange_sql.SEARCH_TERMS,
    exchange.export_json_resources: exchange_sql.EXPORTED_RESOURCES,
    exchange.export_flat_csv: exchange_sql.FLAT_PERSONS,
    exchange.fhir_bundle_pages: exchange_sql.BUNDLE_PAGES,
    exchange.fhir_conformance_gate: exchange_sql.DOCUMENT_VALIDATION_RESULTS,
    exchange.fhir_validate_lines: exchange_sql.PARTNER_FINDINGS,
    exchange.fhir_load_lines: exchange_sql.PARTNER_PATIENTS,
    research.research_cohort: research_sql.COHORT,
    research.opposition_rates: research_sql.OPPOSITION_RATES,
    research.address_history: research_sql.STAYS,
    research.residence_by_year: research_sql.RESIDENCES,
    quality.layer_reconciliation: quality_sql.RECONCILIATION,
    quality.layer_null_profile: quality_sql.NULL_PROFILE,
    quality.silver_lost_values: quality_sql.NULLIFIED_VALUES,
    quality.date_format_census: quality_sql.DATE_FORMAT_PROFILE,
    quality.date_coherence: quality_sql.INCONSISTENT_DATES,
    quality.postal_code_check: quality_sql.INVALID_POSTAL_CODES,
    quality.national_id_check: quality_sql.NATIONAL_ID_VALIDATION_RESULTS,
    quality.crosswalk_anomalies: quality_sql.CROSSWALK_ANOMALIES,
    quality.orphan_rows: quality_sql.ORPHANS,
    quality.excluded_persons: quality_sql.NAMELESS_PERSONS,
    quality.repeated_patient_records: quality_sql.DUPLICATE_RECORDS,
    quality.merge_conflicts: quality_sql.MERGE_CONFLICTS,
    quality.opposition_conflicts: quality_sql.CONFLICTING_ANSWERS,
    merges.ipp_chain_resolution: merges_sql.CHAIN_ROOTS,
    merges.gold_chained_job: merges_sql.CHAINED_DOCUMENTS,
    merges.crosswalk_repair: merges_sql.REPAIRED_CROSSWALK,
    merges.clerk_verdicts_job: merges_sql.NUMBERS_AFTER_VERDICTS,
    merges.fhir_merge_redirects: merges_sql.REDIRECTS,
    merges.identity_clusters: merges_sql.NUMBER_CLUSTERS,
    merges.missed_oppositions: merges_sql.MISSED_OPPOSITIONS,
    matching.duplicate_person_candidates: matching_sql.NEAR_NAME_PAIRS,
    matching.duplicate_search_backtest: matching_sql.SEARCH_RECALL,
    matching.partner_matching: matching_sql.MATCHED_RESOURCES,
    matching.match_weights_em: matching_sql.AGREEMENT_WEIGHTS,
    updates.silver_feed_upsert: updates_sql.RECORDS_AFTER_FEED,
    updates.gold_incremental_merge: updates_sql.DOCUMENTS_AFTER_FEED,
    updates.gold_change_set: updates_sql.FEED_CHANGES,
    updates.fhir_change_transactions: updates_sql.CHANGE_TRANSACTIONS,
    updates.crosswalk_remerge: updates_sql.MERGE_CHANGES,
    updates.patient_versions: updates_sql.RECORD_VERSIONS,
    updates.retention_purge_job: updates_sql.ERASURE_COUNTS,
    streams.stream_bronze_files: streams_sql.LANDED_FILES,
    streams.stream_lake_job: bronze_sql.DOCUMENTS_FROM_CSV,
    streams.stream_master_records: gold_sql.MASTER_RECORDS,
    streams.stream_addresses: streams_sql.ADDRESS_LISTS,
    streams.stream_opposition: streams_sql.OPPOSITION_REGISTER,
    streams.stream_silver_feed: streams_sql.ATTACHED_MESSAGES,
    streams.stream_fhir_upserts: streams_sql.DOCUMENT_UPSERTS,
    streams.stream_feed_quality: streams_sql.FEED_QUALITY,
    streams.stream_identity_changes: streams_sql.IDENTITY_ALERTS,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


def run_selected_plans(request, spark, folder):
    """Return a future of rows per plan tested with this fixture. Runs concurrently, as one plan leaves most cores idle."""
    plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(lambda plan_fn: dicts(plan_fn(spark, folder)), plan)
            for plan in plans
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, small_folder):
    return run_selected_plans(request, spark, small_folder)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        return run_selected_plans(request, spark, odd_folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    return run_selected_plans(request, spark, empty_folder)


@parametrize_plans
def test_matches_sql_on_sample_tables(small_folder, sample_results, plan):
    assert_same_rows(
        sample_results[plan].result(), run_duckdb_query(small_folder, SQL_BY_PLAN[plan])
    )


@parametrize_plans
def test_matches_sql_on_edge_cases_with_hot_keys(odd_folder, odd_results, plan):
    expected = run_duckdb_query(odd_folder, SQL_BY_PLAN[plan])
    assert expected
    assert_same_rows(odd_results[plan].result(), expected)


@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
def test_handles_empty_tables(empty_folder, empty_results, plan):
    rows = empty_results[plan].result()
    if plan in SQL_BY_PLAN:
        assert_same_rows(rows, run_duckdb_query(empty_folder, SQL_BY_PLAN[plan]))
