"""Tests for the retention purge that erases persons from the lake. All patient data is synthetic."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from chartfold.lake import Lake
from chartfold.operators.persons import consolidate
from chartfold.plans import gold_sql
from chartfold.plans.updates import retention_purge_job
from chartfold.sources import layers
from tests.support import (
    assert_same_rows,
    dicts,
    run_duckdb_query,
    read_text_lines,
    to_sorted_tuples,
    write_tables,
)

TABLES = {
    "patients": [
        {"ipp": "1", "nom_naissance": "Erased", "date_deces": "31/12/2014"},
        {"ipp": " 2", "nom_naissance": "Erased"},
        {"ipp": "3", "nom_naissance": "Later", "date_deces": "2015-01-01"},
        {"ipp": "x", "nom_naissance": "Unnumbered", "date_deces": "1990-01-01"},
    ],
    "adresses": [
        ("2", "erased street"),
        ("2", "erased street"),
        ("4", "shared  street"),
    ],
    "identifiants_ipp": [
        ("2", "DEPRECIE", "1"),
        ("4", "DEPRECIE", "1"),
        ("4", "DEPRECIE", "3"),
        (None, "ACTIF", "1"),
    ],
    "opposition_recherche": [("1", "erased")],
}
EXPECTED_ERASURE_LOG = [
    *[
        ("adresses", 2, 0, 2),
        ("adresses", 4, 1, 0),
        ("gold", 1, 0, 1),
        ("gold", 3, 1, 0),
    ],
    *[
        ("identifiants_ipp", 2, 0, 1),
        ("identifiants_ipp", 4, 1, 1),
        ("opposition_recherche", 1, 0, 1),
    ],
    *[("patients", 1, 0, 1), ("patients", 2, 0, 1), ("patients", 3, 1, 0)],
]


def read_all_stored_text(folder):
    return " ".join(
        (
            str(pq.read_table(part_file).to_pylist())
            if part_file.suffix == ".parquet"
            else part_file.read_text()
        )
        for part_file in folder.rglob("part-*")
    )


@pytest.mark.parametrize(
    "stop_at", ["kept_bronze/adresses", "lake/bronze/adresses", "silver/adresses"]
)
def test_interrupted_purge_resumes_with_same_erasure_log(
    spark, tmp_path, monkeypatch, stop_at
):
    folder = write_tables(tmp_path, **TABLES)
    lake_dir = tmp_path / "lake"
    write_parquet = layers.write_parquet

    def write_with_injected_failure(df, path):
        if path.endswith(stop_at) and (lake_dir / "retention").exists():
            write_parquet(df.limit(0), path)
            raise InterruptedError
        return write_parquet(df, path)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(layers, "write_parquet", write_with_injected_failure)
        retention_purge_job(spark, folder, str(lake_dir))
    for _ in range(2):
        assert (
            to_sorted_tuples(retention_purge_job(spark, folder, str(lake_dir)))
            == EXPECTED_ERASURE_LOG
        )
    stored_text = read_all_stored_text(lake_dir)
    assert (
        "erased street" not in stored_text.lower()
        and "Erased" not in stored_text
        and "ERASED" not in stored_text
    )
    bronze = Lake(spark, str(lake_dir)).bronze()
    assert [df.count() for df in bronze] == [2, 1, 2, 0]
    assert to_sorted_tuples(bronze.addresses.select("ipp", "ligne_adresse")) == [
        ("4", "shared  street")
    ]


def test_successive_purges_leave_retained_documents_unchanged(
    spark, odd_folder, tmp_path, hot_keys
):
    for cutoff_date in (date(2015, 1, 1), date(2022, 1, 1)):
        assert (
            not retention_purge_job(spark, odd_folder, str(tmp_path), cutoff_date)
            .filter("erased_rows > 0")
            .isEmpty()
        )
        expired_ids_sql = (
            f"SELECT patient_id FROM persons WHERE death_date < '{cutoff_date}'"
        )
        expected = run_duckdb_query(
            odd_folder,
            f"{gold_sql.DOCUMENTS} WHERE patient_id NOT IN ({expired_ids_sql})",
        )
        assert_same_rows(dicts(Lake(spark, str(tmp_path)).documents()), expected)


def test_purge_too_large_to_broadcast_consolidates_only_once(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(tmp_path, **TABLES)
    lake_dir = tmp_path / "lake"
    monkeypatch.setattr("chartfold.retention.fits_broadcast", lambda table: False)
    with patch("chartfold.lake.consolidate", wraps=consolidate) as consolidate_spy:
        assert (
            to_sorted_tuples(retention_purge_job(spark, folder, str(lake_dir)))
            == EXPECTED_ERASURE_LOG
        )
    assert consolidate_spy.call_count == 1
    assert [df.count() for df in Lake(spark, str(lake_dir)).bronze()] == [2, 1, 2, 0]
    retained_documents = run_duckdb_query(
        folder, f"{gold_sql.DOCUMENTS} WHERE patient_id = 3"
    )
    assert read_text_lines(lake_dir / "gold/patients_fhir") == [
        row["json"] for row in retained_documents
    ]
