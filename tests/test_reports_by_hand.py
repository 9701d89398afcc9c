"""Tests for the quality reports against hand-computed results. All patient data and identifiers are synthetic."""

from chartfold.plans import bronze, gold, quality, silver
from tests.support import record, to_sorted_tuples


def make_archive_rows(*files):
    lines = [
        (dataset, file_name, line)
        for dataset, file_name, text in files
        for line in text.split("\n")
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def test_header_check(run):
    dataset = "opposition_recherche"
    lines = make_archive_rows(
        (dataset, "a", '"ipp",opposition,date_recueil,\n\n1'),
        (dataset, "b", "opposition,_note,ipp,date_recueil"),
        (dataset, "c", "ipp,opposition,date_recueil,ipp"),
        (dataset, "d", "IPP,opposition"),
        ("visits", "e", "ipp"),
    )
    assert to_sorted_tuples(
        run(bronze.csv_header_check, csv_lines=lines).drop("dataset")
    ) == [
        ("a", 3, 1, "", "", False, True),
        ("b", 1, 0, "", "_note", True, True),
        ("c", 1, 0, "", "", False, False),
        ("d", 1, 0, "ipp,date_recueil", "IPP", False, False),
        ("e", 1, 0, "", "ipp", False, False),
    ]


def test_ragged_records(run, stored):
    header = "ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,"
    lines = make_archive_rows(
        (
            "opposition_recherche",
            "a",
            'ipp,opposition,date_recueil\n1,"O,\\"",\n\n2,N\n3,N,,',
        ),
        ("patients", "b", f'{header}\n4,"two\nlines",,,,,,\n5,,,,,,,,'),
        ("patients", "refused", "ipp\n6,6"),
    )
    report = to_sorted_tuples(run(bronze.csv_ragged_records, csv_lines=lines))
    assert report == stored("reports/ragged_records")
    assert report == [
        (3, "opposition_recherche", "a", 3, 2, "2,N"),
        (4, "opposition_recherche", "a", 3, 4, "3,N,,"),
        (6, "patients", "b", 9, 8, '4,"two\nlines",,,,,,'),
    ]


def test_conflicting_codes(run, stored):
    mappings = [
        ("opposition", "Refus", "O"),
        ("opposition", "refus ", "N"),
        ("opposition", "refus", None),
    ]
    codes_df = run(
        silver.mapping_table_codes,
        code_mappings=mappings * 2,
        opposition_recherche=[("1", "REFUS")],
    )
    assert to_sorted_tuples(codes_df) == [("opposition", 1, "REFUS", "O")]
    assert stored("reports/rival_codes") == [
        ("opposition", "refus", "N", False),
        ("opposition", "refus", "O", True),
    ]


def test_mapping_with_null_code_preserves_opposition(run):
    (document,) = run(
        gold.gold_mapped_job,
        patients=[record(1, sex="F")],
        adresses=[{"ipp": "1", "type_adresse": "ancienne"}],
        opposition_recherche=[("1", "oui")],
        code_mappings=[
            ("opposition", "oui", None),
            ("sexe", "f", None),
            ("type_adresse", "ancienne", None),
        ],
    ).collect()
    assert '"gender":"female","address":[{"use":"old"}],"extension"' in document.json


def test_lineage(run):
    patients = [
        record(1),
        record(1),
        record(2, until="9999-12-31"),
        record(3, until="2030-01-01"),
        record(4),
    ]
    crosswalk = [(ipp, "ACTIF", "1") for ipp in "1223"] + [("4", "DEPRECIE", "1")]
    lineage_df = run(
        gold.survivorship_lineage,
        patients=[*patients, record(5, None)],
        identifiants_ipp=crosswalk,
    )
    assert to_sorted_tuples(lineage_df) == [
        *[
            (1, 1, 2, "kept"),
            (1, 2, 1, "tie"),
            (1, 3, 1, "validity"),
            (1, 4, 1, "status"),
        ],
        (5, 5, 1, "kept"),
    ]


def test_reconciliation(run):
    report_df = run(
        quality.layer_reconciliation,
        patients=[record(1), record(2), record(3, None), record("x")],
        identifiants_ipp=[("2", "DEPRECIE", "1"), ("2", "DEPRECIE", "3")],
        adresses=[
            ("1", "a"),
            ("2", "A "),
            ("2", "b"),
            ("3", "c"),
            ("9", "d"),
            (None, "e"),
        ],
    )
    assert to_sorted_tuples(report_df) == [
        ("adresses", 6, 1, 3, 2, 2),
        ("opposition_recherche", 0, 0, 0, 0, 0),
        ("patients", 4, 1, 2, 1, 1),
    ]


def test_null_profile(run):
    profile_df = run(
        quality.layer_null_profile,
        patients=[record(1, " ", "[]"), record("x", None), record(2, "\t")],
    )
    column_filter = (
        "column_name IN ('nom_naissance', 'prenoms', 'family', 'address', 'ville')"
    )
    assert to_sorted_tuples(profile_df.filter(column_filter).drop("dataset")) == [
        *[
            ("bronze", "nom_naissance", 3, 1, 1),
            ("bronze", "prenoms", 3, 2, 0),
            ("bronze", "ville", 0, 0, 0),
        ],
        *[("gold", "address", 2, 2, 0), ("gold", "family", 2, 0, 2)],
        *[
            ("silver", "nom_naissance", 3, 1, 2),
            ("silver", "prenoms", 3, 2, 1),
            ("silver", "ville", 0, 0, 0),
        ],
    ]


def test_nullified_values(run):
    answers = [
        ("1.0", "refus", "31/02/2020"),
        ("1", "refus", None),
        (None, "Refus", " "),
        ("2", "oui", "2020/02/29"),
    ]
    assert to_sorted_tuples(
        run(quality.silver_lost_values, opposition_recherche=answers).drop("dataset")
    ) == [
        *[
            ("date_recueil", " ", 1),
            ("date_recueil", "31/02/2020", 1),
            ("ipp", "1.0", 1),
        ],
        *[("opposition", "Refus", 1), ("opposition", "refus", 2)],
    ]


def test_date_format_profile(run):
    raw_dates = ["31/01/2019", "01/02/2020", "2020-02-30", "", None, "2021/03/04"]
    profile_df = run(
        quality.date_format_census,
        opposition_recherche=[(None, None, raw_date) for raw_date in raw_dates],
    )
    assert to_sorted_tuples(profile_df.drop("dataset", "column_name")) == [
        ("dd/MM/yyyy", 2, "2019-01-31", "2020-02-01"),
        ("missing", 1, None, None),
        ("unreadable", 2, None, None),
        ("yyyy/MM/dd", 1, "2021-03-04", "2021-03-04"),
    ]


def test_date_consistency(run):
    patients = [
        record(1, born="2000-01-01", died="2000-01-01", until="2000-01-01"),
        record(2, born="2025-01-03", died="2025-01-02", until="2025-01-01"),
        record("x", born="2030-01-01"),
    ]
    answers = [
        ("1", "O", answer_date)
        for answer_date in ("1999-12-31", "2000-01-01", "2025-01-01")
    ]
    addresses = [
        {"ipp": "3", "date_debut": "2020-01-02", "date_fin": end_date}
        for end_date in ("2020-01-01", "2020-01-02")
    ]
    assert to_sorted_tuples(
        run(
            quality.date_coherence,
            patients=patients,
            opposition_recherche=answers,
            adresses=addresses,
        )
    ) == [
        ("adresses", 3, "end_before_start", 1),
        ("opposition_recherche", 1, "outside_life", 2),
        *[
            ("patients", 2, rule, 1)
            for rule in ("death_before_birth", "future", "validity_before_birth")
        ],
    ]


def test_postal_codes(run):
    locations = [
        ("69002", "Lyon", None),
        ("69001", "LYON", "france"),
        (" 69001", "Lyon", None),
        (None, "Nice", None),
    ]
    locations += [("NW1", "Lyon", "Royaume-Uni"), ("1", " ", None)]
    assert to_sorted_tuples(
        run(
            quality.postal_code_check,
            adresses=[(None, None, *location) for location in locations],
        )
    ) == [
        ("LYON", " 69001", "malformed", 1, "69001"),
        ("NICE", None, "missing", 1, None),
    ]


def test_national_id_validation(run):
    male_nir = "180020000000138"
    female_nir = "280030000000203"
    patients = [
        record(1, born="1980-02-29", sex="M"),
        record(2, born="1980-03-01"),
        record(3, None),
    ]
    ids = [
        ("1", "NIR", male_nir),
        ("1", "ins", f" {male_nir}"),
        ("2", "NIR", male_nir),
        ("3", "NIR", male_nir),
        ("1", "NIR", female_nir),
    ]
    ids += [("1", "NIR", "18"), ("1", "NIR", male_nir[:-1] + "9"), ("1", "EXT", "7")]
    assert to_sorted_tuples(
        run(quality.national_id_check, patients=patients, external_ids=ids)
    ) == [
        *[
            (1, "18", "format", 1),
            (1, male_nir, "ok", 2),
            (1, male_nir[:-1] + "9", "check_key", 1),
            (1, female_nir, "sex", 1),
        ],
        (2, male_nir, "birth", 2),
    ]


def test_crosswalk_anomalies(run):
    crosswalk = [
        ("1", "ACTIF"),
        ("2", "DEPRECIE", "1"),
        ("3", "ACTIF", "2"),
        ("4", "DEPRECIE", "4"),
    ]
    crosswalk += [("5", "?"), ("5", "DEPRECIE", "9"), (None, "?", "1")]
    assert to_sorted_tuples(
        run(quality.crosswalk_anomalies, identifiants_ipp=crosswalk)
    ) == [
        *[(3, "chain"), (3, "live_redirect"), (4, "deprecated_alone")],
        *[
            (5, "conflicting"),
            (5, "repeated"),
            (5, "unknown_principal"),
            (5, "unknown_status"),
        ],
    ]


def test_orphan_rows(run):
    orphans_df = run(
        quality.orphan_rows,
        patients=[record(1, None)],
        identifiants_ipp=[
            ("2", "DEPRECIE", "1"),
            ("2", "DEPRECIE", "8"),
            ("3", "DEPRECIE", "4"),
        ],
        adresses=[("2",), ("3",), ("3",), (None,)],
        opposition_recherche=[("1", "O"), ("4", "O"), ("4", "N")],
    )
    assert to_sorted_tuples(orphans_df) == [
        ("adresses", 3, 2, True, False),
        ("opposition_recherche", 4, 2, False, True),
    ]


def test_excluded_persons(run):
    excluded_df = run(
        quality.excluded_persons,
        patients=[
            record(1, None),
            record(2, " "),
            record(2, "Zed"),
            record(2, "Abel"),
            record(3, None),
            record(4, ""),
        ],
        identifiants_ipp=[("2", "DEPRECIE", "1")],
        adresses=[("1", "a"), ("2", "A")],
        opposition_recherche=[("2", "oui")],
    )
    assert to_sorted_tuples(excluded_df) == [
        (1, 1, 4, "ABEL", 1, True),
        (3, 3, 1, None, 0, False),
    ]


def test_duplicate_records(run):
    duplicates = [
        record("01"),
        record(2, "VIDAL "),
        record(3, until="2020-01-01"),
        record(4, given="[]"),
    ]
    patients = [*map(record, range(1, 7)), *duplicates, record(5, until="9999-12-31")]
    assert to_sorted_tuples(
        run(quality.repeated_patient_records, patients=patients)
    ) == [
        *[
            (1, 2, 1, 1, "copies"),
            (2, 2, 2, 1, "respellings"),
            (3, 2, 2, 2, "versions"),
        ],
        *[(4, 2, 2, 2, "conflict"), (5, 2, 2, 2, "conflict")],
    ]


def test_merge_conflicts(run):
    patients = [
        record(1, "Faure"),
        record(2, "Fauré", sex="M"),
        record(2, "Fauré", sex="F"),
        record(3),
        record(3, "X"),
    ]
    conflicts_df = run(
        quality.merge_conflicts,
        patients=patients,
        identifiants_ipp=[("2", "DEPRECIE", "1")],
    )
    assert to_sorted_tuples(conflicts_df) == [
        (1, "nom_naissance", 2, "FAURE", "FAURÉ"),
        (1, "sexe", 2, None, "F"),
    ]


def test_opposition_conflicts(run):
    consent_dates = {"1": "2020-01-01", "2": "2020-01-02", "3": None}
    answers = [(ipp, "O", "2020-01-01") for ipp in "11234"] + [
        (ipp, "N", answer_date) for ipp, answer_date in consent_dates.items()
    ]
    assert to_sorted_tuples(
        run(quality.opposition_conflicts, opposition_recherche=[*answers, ("4", "?")])
    ) == [
        (1, 2, 1, "2020-01-01", "2020-01-01", "O"),
        (2, 1, 1, "2020-01-01", "2020-01-02", "N"),
        (3, 1, 1, "2020-01-01", None, "undated"),
    ]
