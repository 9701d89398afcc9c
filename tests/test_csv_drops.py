"""Test CSV ingestion from drop folders. The malformed CSV data is synthetic."""

import csv
import io
import random

import pytest

from chartfold.operators.csv_records import assemble_records
from chartfold.plans.bronze import bronze_job, csv_header_check
from chartfold.sources import csv_drops
from chartfold.sources.csv_drops import Drops, land
from chartfold.sources.line_archive import split_archive_into_blocks
from chartfold.sources.schemas import OPPOSITION_ANSWERS, PATIENTS
from tests.support import settings, table, to_sorted_tuples, write_tables

PATIENT_HEADER = ",".join(PATIENTS.columns)


def write_drop_folder(tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize("few_files", [True, False])
def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(csv_drops, "fits_broadcast", lambda files: few_files)
    folder = write_drop_folder(
        tmp_path,
        {
            "opposition_recherche.csv": "\ufeffipp,opposition,date_recueil\r\n1,O,d1\r\n",
            "opposition_recherche/2025/a [1].csv": (
                ',date_recueil,_city,"opposition",ipp,IPP,a.b\nx,d2,Nice,N,2,big,dot\n'
            ),
            "opposition_recherche/twice.csv": "ipp,opposition,date_recueil,ipp\n3,O,d3,4\n",
            "visits/a.csv": "ipp\n5\n",
        },
    )
    landing = land(spark, Drops(folder))
    answers_df = landing.datasets.answers.drop("source_file")
    assert answers_df.columns == [*OPPOSITION_ANSWERS.columns, "IPP_", "_city", "a.b"]
    expected = [
        ("1", "O", "d1", None, None, None),
        ("2", "N", "d2", "big", "Nice", "dot"),
    ]
    assert sorted(map(tuple, answers_df.collect())) == expected
    assert to_sorted_tuples(landing.refused.select("dataset", "line_count")) == [
        ("opposition_recherche", 2),
        ("unknown", 2),
    ]
    assert landing.datasets.patients.isEmpty()


def test_missing_drop_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        land(spark, Drops(str(tmp_path / "mistyped")))


def test_records_round_trip_at_any_block_size(spark, tmp_path):
    rng = random.Random(0)
    records = [
        (
            f"{ipp:03d}",
            *("".join(rng.choices('ab",\n\r ', k=rng.randint(1, 6))) for _ in range(7)),
        )
        for ipp in range(300)
    ]
    records.append(("999", "a value over many blocks\n" * 200, *"abcdef"))
    content = io.StringIO()
    csv.writer(content, lineterminator="\n").writerows([PATIENTS.columns, *records])
    folder = write_drop_folder(
        tmp_path,
        {
            "patients/large.csv": content.getvalue(),
            "patients/small.csv": PATIENT_HEADER,
        },
    )
    for block_size in ("1000", "1m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
            assert (
                to_sorted_tuples(
                    land(spark, Drops(folder)).datasets.patients.drop("source_file")
                )
                == records
            )


def test_ingests_files_with_many_extra_columns_and_values(spark, tmp_path):
    extra_columns = [f"extra{index:04d}" for index in range(1001)]
    files = {
        "opposition_recherche/wide.csv": f"ipp,opposition,date_recueil,{','.join(extra_columns)}\n1,O,,{','.join(extra_columns)}\n",
        "opposition_recherche/long.csv": f"ipp,opposition,date_recueil\n2,N,{',' * 50_000}\n",
        "patients.csv": f"{PATIENT_HEADER}\n3"
        + f'{"," * 15_000}"two\nlines"' * 5
        + "\n4,next\n",
    }
    datasets = land(spark, Drops(write_drop_folder(tmp_path, files))).datasets
    assert datasets.answers.columns == [
        *OPPOSITION_ANSWERS.columns,
        *extra_columns,
        "source_file",
    ]
    assert to_sorted_tuples(datasets.answers.select("ipp", extra_columns[-1])) == [
        ("1", extra_columns[-1]),
        ("2", None),
    ]
    assert to_sorted_tuples(datasets.patients.select("ipp", "nom_naissance")) == [
        ("3", None),
        ("4", "next"),
    ]


def test_header_check_accepts_same_files_as_ingestion(spark, tmp_path):
    files = [
        (OPPOSITION_ANSWERS.name, "marked", '\ufeff"ipp",opposition,date_recueil'),
        (OPPOSITION_ANSWERS.name, "spaced", " ipp,opposition,date_recueil"),
        ("patients.csv", "suffixed", PATIENT_HEADER),
    ]
    lines = [
        (dataset, name, text)
        for dataset, name, header in files
        for text in (header, name)
    ]
    folder = write_tables(
        tmp_path, csv_lines=[(line_id, *line) for line_id, line in enumerate(lines)]
    )
    accepted_files = to_sorted_tuples(
        csv_header_check(spark, folder).filter("accepted").select("file_name")
    )
    assert (
        accepted_files
        == to_sorted_tuples(
            bronze_job(spark, folder).selectExpr("field_values[0] AS ipp")
        )
        == [("marked",)]
    )


def test_malformed_quoting_does_not_drop_records(spark, tmp_path):
    files = {
        "patients.csv": f'{PATIENT_HEADER}\n1,O"Neil\n2,"a"b\n3,fine\n4,"never closed\n',
        "opposition_recherche.csv": 'ipp,opposition,date_recueil\n1,"open\n2,N,\n',
    }
    datasets = land(spark, Drops(write_drop_folder(tmp_path, files))).datasets
    assert to_sorted_tuples(datasets.patients.select("ipp")) == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]
    assert to_sorted_tuples(datasets.answers.select("ipp")) == [("1",), ("2",)]


@pytest.mark.parametrize("block_bits", [0, 1, 16])
def test_unescaped_quote_preserves_record_boundaries(spark, block_bits):
    records = [
        "header",
        '1,O"Neil',
        '2,"two\n\nbreaks","one\n",x',
        "",
        '3,"""\n""",y',
        '4,"never\nclosed',
    ]
    lines = [
        (line_id, "patients", "f", text)
        for line_id, text in enumerate("\n".join(records).split("\n"))
    ]
    records_df = assemble_records(
        split_archive_into_blocks(table(spark, "csv_lines", lines), block_bits)
    )
    assert [
        text for _, text in to_sorted_tuples(records_df.select("line_id", "line_text"))
    ] == records
