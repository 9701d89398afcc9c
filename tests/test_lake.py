"""End-to-end tests of the CSV-to-FHIR pipeline via the Python API and CLI. All patient data is synthetic."""

import json
from pathlib import Path

import pytest

from chartfold import lake as lake_module
from chartfold.cli import PLANS, main
from chartfold.fhir.resource import DocumentStyle
from chartfold.lake import Lake
from chartfold.plans.bronze import csv_to_fhir_job
from chartfold.sources import layers
from chartfold.sources.csv_drops import Drops
from chartfold.sources.layers import UnfinishedLayerError
from chartfold.sources.schemas import MissingColumnsError
from tests.support import table, read_text_lines, to_sorted_tuples, write_tables

FILES = {
    "patients.csv": """\
ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,
10,Vidal  roche,,"[""ana "",""ANA"",""lou-anne""]",07/03/1991,Femme,,2099-12-31,
10,VIDAL ROCHE,,"[""Ana"",""Lou-Anne""]",1991-03-07,F,,2099-12-31,
11,VIDAL,,"[""Ana""]",1991-03-07,2,,,
20,"Noir
dit Blanc",,[],1980/12/31,autre,31-01-2020,,
30,,,"[""Max""]",1970-01-01,1,,,
31,BLANC,,"[""Max""]",1970-01-01,h,,2011-11-11,
40,Fauré,,"[""É lise""]",1970-1-1, m ,31/02/2021,junk,
50,Gris,,,01-02-2003,F
51,Grise,,Eve,01-02-2003,F,,,,surplus
none,Nobody,,,,,,,
""",
    "adresses.csv": """\
ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin
11,"9 r. \\"B\\", bis",,Nice,,ancienne,01/01/2000,
10,1  rue A,01000,Lyon,France,actuelle,2020-01-01,
11,1 RUE a,01000,LYON,france,domicile,2010-01-01,
50,5 quai C,69,Metz,France,,,
""",
    "identifiants_ipp.csv": """\
ipp,statut,ipp_principal,date_modification
10,ACTIF,,
11,DÉPRÉCIÉ,10,2015-01-01
20,inactif,,
30,ACTIF,,
31,deprecie,30,
40,ACTIF,,
51,ACTIF,50,
60,DEPRECIE,,
""",
    "opposition_recherche.csv": "ipp,opposition,date_recueil\n11,oui ,2001-01-01\n10,N,2020-01-01\n20,?,\n99,O,\n",
}


def make_patient_json(patient_id: int, extra_fields: str) -> str:
    return (
        f'{{"resourceType":"Patient","id":"{patient_id}","text":{{"status":"generated",'
        '"div":"<div xmlns=\\"http://www.w3.org/1999/xhtml\\">Patient details</div>"},'
        f'"identifier":[{{"use":"usual","system":"http://fhir.healthdata.fr/sid/ipp","value":"{patient_id}"}}],{extra_fields}}}'
    )


EXPECTED_DOCUMENTS = [
    make_patient_json(
        10,
        '"active":true,"name":[{"use":"official","family":"VIDAL ROCHE","given":["Ana","Lou-Anne"]}],'
        '"gender":"female","birthDate":"1991-03-07","address":['
        '{"line":"1 RUE A","postalCode":"01000","city":"LYON","country":"FRANCE","use":"home"},'
        '{"line":"9 R. \\"B\\", BIS","city":"NICE","use":"old"}],'
        '"extension":[{"url":"http://fhir.healthdata.fr/StructureDefinition/opposition","valueBoolean":true}]',
    ),
    make_patient_json(
        20,
        '"active":false,"name":[{"use":"official","family":"NOIR DIT BLANC","given":["UNKNOWN"]}],'
        '"gender":"unknown","birthDate":"1980-12-31","deceasedDateTime":"2020-01-31"',
    ),
    make_patient_json(
        40,
        '"active":true,"name":[{"use":"official","family":"FAURÉ","given":["É lise"]}],"gender":"male"',
    ),
    make_patient_json(
        50,
        '"active":true,"name":[{"use":"official","family":"GRIS","given":["UNKNOWN"]}],"gender":"female",'
        '"birthDate":"2003-02-01",'
        '"address":[{"line":"5 QUAI C","postalCode":"69","city":"METZ","country":"FRANCE","use":"home"}]',
    ),
]


def write_input_files(folder):
    folder.mkdir()
    for name, content in FILES.items():
        (folder / name).write_text(content, encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a lake with the bronze, silver and gold commands and return its root path."""
    root = tmp_path_factory.mktemp("built")
    main(["bronze", "--drops", write_input_files(root / "drops"), "--lake", str(root)])
    main(["silver", "--lake", str(root)])
    main(["gold", "--lake", str(root)])
    return root


def test_layer_commands_write_expected_documents(built):
    assert sorted(read_text_lines(built / "gold/patients_fhir")) == EXPECTED_DOCUMENTS


def test_bronze_keeps_string_types_and_drops_unnamed_column(spark, built):
    patients_df = spark.read.parquet(str(built / "bronze/patients"))
    assert patients_df.dtypes == [
        (name, "string") for name in FILES["patients.csv"].split(",\n")[0].split(",")
    ]
    assert patients_df.count() == 10


def test_preview_prints_rows_of_each_dataset(spark, tmp_path, capsys):
    main(
        [
            "bronze",
            "--drops",
            write_input_files(tmp_path / "drops"),
            "--lake",
            str(tmp_path),
            "--preview",
        ]
    )
    stdout = capsys.readouterr().out
    assert {name.removesuffix(".csv") for name in FILES} <= set(stdout.splitlines())
    assert "|Vidal  roche" in stdout and "|5 quai C" in stdout


def test_export_formats_contain_same_persons(built, tmp_path):
    for export_format in ("json", "csv", "bundles"):
        main(
            [
                "export",
                "--lake",
                str(built),
                "--format",
                export_format,
                "--output",
                str(tmp_path),
            ]
        )
    assert sorted(read_text_lines(tmp_path / "json")) == EXPECTED_DOCUMENTS
    (bundle,) = map(json.loads, read_text_lines(tmp_path / "bundles"))
    assert [entry["resource"] for entry in bundle["entry"]] == [
        json.loads(line) for line in EXPECTED_DOCUMENTS
    ]
    expected_row = '10,VIDAL ROCHE,"Ana,Lou-Anne",female,1991-03-07,,true,true,1 RUE A,01000,LYON,FRANCE,2'
    assert expected_row in read_text_lines(tmp_path / "csv")


def test_stream_command_resolves_patient_ids_from_lake(spark, built, tmp_path):
    table(spark, "opposition_recherche", [("31", "oui", "02/01/2025")]).write.parquet(
        str(tmp_path / "inbox")
    )
    main(
        [
            "stream",
            "opposition",
            "--lake",
            str(built),
            "--inbox",
            str(tmp_path / "inbox"),
        ]
    )
    register_df = spark.read.parquet(str(built / "streams/opposition/register/*"))
    assert to_sorted_tuples(register_df.select("patient_id", "first_opposed")) == [
        (30, "2025-01-02")
    ]


def test_plan_command_passes_parameters(spark, small_folder, tmp_path):
    main(
        [
            "plan",
            "residence_by_year",
            "--tables",
            small_folder,
            "--output",
            str(tmp_path),
            "--years",
            "2019",
            "2022",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "results/residence_by_year"))
    assert to_sorted_tuples(result_df.select("study_year").distinct()) == [
        (2019,),
        (2022,),
    ]


def test_report_runs_on_bronze_layer(spark, built, tmp_path):
    main(
        [
            "plan",
            "orphan_rows",
            "--tables",
            str(built / "bronze"),
            "--output",
            str(tmp_path),
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "results/orphan_rows"))
    ) == [("opposition_recherche", 99, 1, False, True)]


def test_person_command_looks_up_document_by_id(built, tmp_path, capsys):
    main(
        [
            "plan",
            "person_partitioned_store",
            "--tables",
            str(built / "bronze"),
            "--output",
            str(tmp_path),
        ]
    )
    main(["person", "10", "--store", str(tmp_path / "by_person")])
    assert capsys.readouterr().out.splitlines() == EXPECTED_DOCUMENTS[:1]
    with pytest.raises(SystemExit, match="no document"):
        main(["person", "30", "--store", str(tmp_path / "by_person")])


def test_mapping_change_triggers_rebuild_from_silver(spark, tmp_path, capsys):
    mappings_path = tmp_path / "codes.csv"
    command = [
        "all",
        "--drops",
        write_input_files(tmp_path / "drops"),
        "--lake",
        str(tmp_path),
        "--mappings",
        str(mappings_path),
    ]

    def build_and_get_opted_out_ids(mapping_row):
        mappings_path.write_text(f"field_name,raw_value,mapped_code\n{mapping_row}\n")
        main(command)
        return [
            patient_id
            for patient_id, line in to_sorted_tuples(
                Lake(spark, str(tmp_path)).documents()
            )
            if "extension" in line
        ]

    assert build_and_get_opted_out_ids("opposition,?,N") == [10]
    assert build_and_get_opted_out_ids("opposition,?,O") == [10, 20]
    assert capsys.readouterr().out.splitlines() == [
        "built: bronze, silver, gold",
        "built: silver, gold",
    ]


def test_missing_layer_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="silver is missing or unfinished"):
        main(["gold", "--lake", str(tmp_path)])


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_plan():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in PLANS if f"`{name}`" not in readme] == []


def test_interrupted_build_resumes_after_last_completed_layer(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    drop_folder = Drops(write_input_files(tmp_path / "drops"))
    write_parquet = layers.write_parquet

    def interrupt_silver_write(df, path):
        if path.endswith("silver/ipp"):
            raise InterruptedError
        return write_parquet(df, path)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(lake_module.layers, "write_parquet", interrupt_silver_write)
        lake.build(drop_folder)
    with pytest.raises(UnfinishedLayerError):
        lake.build_gold()

    assert lake.build(drop_folder) == ["silver", "gold"]
    assert lake.build(drop_folder) == []
    assert [
        line for _, line in to_sorted_tuples(lake.documents())
    ] == EXPECTED_DOCUMENTS
    assert Lake(spark, str(tmp_path), DocumentStyle(line_as_list=True)).build(
        drop_folder
    ) == ["gold"]

    (tmp_path / "drops/opposition_recherche.csv").write_text("ipp,opposition\n10,O\n")
    assert lake.build(drop_folder) == ["bronze", "silver", "gold"]
    assert to_sorted_tuples(lake.refused_files().select("missing_columns")) == [
        ("date_recueil",)
    ]
    assert [
        "extension" in line for line in read_text_lines(tmp_path / "gold/patients_fhir")
    ] == [False] * 4


def test_archive_is_reingested_only_when_changed(spark, tmp_path):
    def ingest_and_get_run_id(*csv_rows):
        lines = ["ipp,opposition,date_recueil", *csv_rows]
        archive = [
            (line_id, "opposition_recherche", "a.csv", text)
            for line_id, text in enumerate(lines)
        ]
        csv_to_fhir_job(
            spark, write_tables(tmp_path / "tables", csv_lines=archive), str(tmp_path)
        )
        return layers.get_last_run_id(spark, str(tmp_path / "bronze"))

    assert (
        ingest_and_get_run_id("1,O,")
        == ingest_and_get_run_id("1,O,")
        != ingest_and_get_run_id("1,N,")
    )


def test_externally_written_layer_is_checked_for_missing_columns(
    spark, built, tmp_path
):
    bronze = Lake(spark, str(built)).bronze()
    layers.write_datasets(
        bronze._replace(answers=bronze.answers.drop("opposition")),
        str(tmp_path / "bronze"),
    )
    with pytest.raises(
        MissingColumnsError, match="opposition_recherche lacks the columns opposition"
    ):
        Lake(spark, str(tmp_path)).build_silver()
