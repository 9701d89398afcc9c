"""Test exchange, research and update jobs against hand-computed results. All patient data is synthetic."""

import json
from datetime import timedelta

import pytest

from chartfold.cli import main
from chartfold.fhir.profile import validate_profile
from chartfold.fhir.resource import IPP_SYSTEM
from chartfold.fhir.search import search
from chartfold.operators.updates import open_message_quarantine
from chartfold.plans import exchange, matching, research, streams, updates
from chartfold.sources.tables import create_local_table
from tests.support import (
    FEED_START,
    get_executed_plan,
    make_message,
    record,
    to_sorted_tuples,
)


def make_resource_json(**overrides):
    valid_resource = {
        "resourceType": "Patient",
        "id": "r",
        "text": {"div": "<div></div>"},
        "identifier": [{"system": "s", "value": "v"}],
        "name": [{"use": "official", "family": "Vidal"}],
    }
    return json.dumps(valid_resource | overrides)


def make_received_rows(*lines):
    return [(line_id, "clinic", line) for line_id, line in enumerate(lines)]


def make_address_row(start, end=None, line="a", **overrides):
    return {
        "ipp": "1",
        "ligne_adresse": line,
        "date_debut": start,
        "date_fin": end,
        **overrides,
    }


def test_reports_each_validation_rule_violation(run, stored):
    # Each invalid line has one injected defect and maps to the rule it violates.
    cases = {
        make_resource_json(
            id="a" * 64, gender=None, birthDate="2000-02-29", address=[], Gender=1
        ): None,
        make_resource_json().replace('{"', '{"x": 1, "x": {"y": 1, "y": 2}, "'): None,
        make_resource_json() + "{}": "json",
        None: "json",
        make_resource_json(resourceType="patient"): "resource_type",
        make_resource_json(id="a" * 65): "id",
        make_resource_json(id=7): "id",
        make_resource_json(
            identifier=[{"system": "s", "value": "v"}, {"system": "s", "value": " "}]
        ): "identifier",
        make_resource_json(
            name=[{"use": "usual", "family": "A"}, {"use": "official"}]
        ): "name",
        make_resource_json(gender="F"): "gender",
        make_resource_json(birthDate="1900-02-29"): "birth_date",
        make_resource_json(address=["x"]): "address",
        make_resource_json(address=[{"line": "x"}]): "address_line",
        make_resource_json(text={"div": "<div>"}): "narrative",
        make_resource_json(extension=[{"url": "http://example.org/x"}]): "reserved_url",
    }
    findings = to_sorted_tuples(
        run(exchange.fhir_validate_lines, partner_resources=make_received_rows(*cases))
    )
    assert (
        findings
        == stored("reports/partner_findings")
        == [case for case in enumerate(cases.values()) if case[1]]
    )


def test_loads_latest_valid_line_per_resource(run, stored):
    names = [
        {"use": "official", "family": " "},
        {"use": "official", "family": "É ", "given": ["A", "B"]},
    ]
    lines = [
        make_resource_json(gender="male"),
        make_resource_json(
            name=names, address=[{"line": "x", "city": "Lyon"}, {"postalCode": "1"}]
        ),
        make_resource_json(gender="?"),
        make_resource_json(
            id="R",
            name=[{"use": "official", "family": "F", "given": ["A", 1]}],
            birthDate="2000-01-01",
        ),
    ]
    assert to_sorted_tuples(
        run(exchange.fhir_load_lines, partner_resources=make_received_rows(*lines))
    ) == [
        ("clinic", "R", 3, "F", None, None, "2000-01-01", None, None, 0),
        ("clinic", "r", 1, "É ", ["A", "B"], None, None, None, "Lyon", 2),
    ]
    assert stored("partners/quarantine") == [(2, "clinic", "gender", lines[2])]


def test_partner_resources_match_at_most_one_person(run):
    birth_date = "2000-01-01"
    patients = [
        record(1, "Cœur-Roy", "Zoé,Ana", birth_date),
        record(2, "Roy", "Max", birth_date),
        record(3, "Roy", "max", birth_date),
    ]
    names = {
        "a": ("coeur roy", ["ZOE"]),
        "b": ("Roy", ["Max"]),
        "c": ("Cœur-Roy", ["Ana", "Zoé"]),
        "d": ("Roy", []),
    }
    lines = [
        make_resource_json(
            id=resource_id,
            birthDate=birth_date,
            name=[{"use": "official", "family": family, "given": given}],
        )
        for resource_id, (family, given) in names.items()
    ]
    matches_df = run(
        matching.partner_matching,
        patients=patients,
        partner_resources=make_received_rows(*lines),
    ).drop("partner")
    assert to_sorted_tuples(matches_df) == [
        *[("a", 1, 1, "matched"), ("b", 2, None, "ambiguous")],
        *[("c", 0, None, "new"), ("d", 0, None, "new")],
    ]


DETAILED_PERSON_TABLES = {
    "patients": [record(1, "D'Été", "Zoé,zoe,?", "01/02/1980", "F"), record(3, "Dete")],
    "identifiants_ipp": [("2", "DEPRECIE", "1")],
    "adresses": [
        ("1", "1 rue A", "nw1 6xe", "Lyon"),
        ("2", None, None, "LYON", None, "ancienne"),
        ("9", "b", "1"),
    ],
    "telecoms": [
        ("2", "PHONE", "00999 1234-5678"),
        ("1", "phone", "+99912345678"),
        ("1", "email", "A@b.test"),
    ],
    "external_ids": [("2", "ext", "l-1"), ("1", "NIR", "123")],
}


def test_extended_document_includes_telecoms_and_external_ids(run):
    full, minimal = (
        json.loads(line)
        for _, line in to_sorted_tuples(
            run(exchange.fhir_extended_job, **DETAILED_PERSON_TABLES)
        )
    )
    assert (
        list(full)[3:8] == ["identifier", "active", "name", "telecom", "gender"]
        and "telecom" not in minimal
    )
    assert full["identifier"][1:] == [
        {"use": "secondary", "system": "urn:example:ext", "value": "L1"}
    ]
    assert full["telecom"] == [
        {"system": "email", "value": "a@b.test"},
        {"system": "phone", "value": "+99912345678"},
    ]
    assert [entry.get("line") for entry in full["address"]] == [None, ["1 RUE A"]]


def test_search_index_contents_and_filter_pushdown(run, tmp_path, capsys):
    index_df = run(exchange.fhir_search_index, **DETAILED_PERSON_TABLES)
    assert to_sorted_tuples(index_df) == [
        *[
            ("address-city", "LYON", 1, 1),
            ("address-postalcode", "NW16XE", 1, 1),
            ("birthdate", "1980-02-01", 1, 1),
        ],
        *[
            ("email", "a@b.test", 1, 1),
            ("family", "DETE", 1, 2),
            ("family", "DETE", 3, 2),
        ],
        *[
            ("gender", "female", 1, 1),
            ("gender", "unknown", 3, 1),
            ("given", "ZOE", 1, 1),
        ],
        *[
            ("identifier", f"{IPP_SYSTEM}|{patient_id}", patient_id, 1)
            for patient_id in (1, 3)
        ],
        *[("identifier", "urn:example:ext|L1", 1, 1), ("phone", "+99912345678", 1, 1)],
    ]
    plan = get_executed_plan(search(index_df, "family", "d'été"))
    assert (
        "EqualTo(search_value,DETE)" in plan
        and "= family)" in plan.split("PartitionFilters")[1]
    )
    main(["search", "given", "zoé", "--index", f"{tmp_path}/gold/search_index"])
    assert "|ZOE" in capsys.readouterr().out


def test_merges_overlapping_and_adjacent_address_periods(run):
    periods = [
        ("2020-01-01", "2020-03-31"),
        ("2020-01-10", "2020-01-11"),
        ("2020-04-01", "2020-04-30"),
    ]
    periods += [
        ("2020-05-01", "2020-04-01"),
        (None,),
        *[("2020-05-02",)] * 2,
        ("2019-01-01", "2020-01-01", "b"),
    ]
    history_df = run(
        research.address_history,
        adresses=[make_address_row(*period) for period in periods],
    )
    assert to_sorted_tuples(history_df.drop("patient_id", "postal_code", "city")) == [
        ("A", "2020-01-01", "2020-04-30", 3, True),
        ("A", "2020-05-02", "9999-12-31", 2, False),
        ("B", "2019-01-01", "2020-01-01", 1, True),
    ]


def test_residence_by_year_uses_address_as_of_january_first(run):
    moves = [
        make_address_row("2021-01-01", "2022-01-01", code_postal=code)
        for code in ("3", "2", None)
    ]
    addresses = [make_address_row("2010-01-01", code_postal="1"), *moves]
    residences_df = run(
        research.residence_by_year,
        patients=[record(1, died="2023-01-01")],
        adresses=addresses,
    )
    assert to_sorted_tuples(residences_df.select("study_year", "postal_code")) == [
        (2020, "1"),
        (2021, "2"),
        (2022, "2"),
        (2023, "1"),
    ]


def test_cohort_excludes_only_persons_who_opted_out(run):
    cohort_df = run(
        research.research_cohort,
        patients=[
            record(1),
            record(3, born="1950-12-31", died="2020-01-01", sex="2"),
            record(4),
        ],
        identifiants_ipp=[("2", "DEPRECIE", "1")],
        opposition_recherche=[
            ("2", "oui", "2001-01-01"),
            ("1", "non", "2024-01-01"),
            ("3", "N"),
            ("4", "refus"),
        ],
        adresses=[
            ("3", "b", "2", None, "y"),
            *[(ipp, "a", "1", None, "x", "ancienne") for ipp in "34"],
        ],
    )
    assert to_sorted_tuples(cohort_df) == [
        (3, "female", 1950, 2020, "2", "Y", True),
        (4, "unknown", None, None, None, None, False),
    ]


def test_patient_versions_are_ordered_by_event_time(run):
    states = [
        (0, "a", None),
        (1, "A ", False),
        (2, "b", None),
        (2, "b", True),
        (3, "c", True),
        (4, "a", None),
    ]
    feed = [
        make_message(
            message_id, "1", hour, delay=-hour, nom_naissance=name, withdrawn=withdrawn
        )
        for message_id, (hour, name, withdrawn) in enumerate(states)
    ]
    versions_df = run(
        updates.patient_versions,
        patient_feed=[*feed[::-1], feed[0], make_message(9, "x", 0)],
    )
    event_times = [FEED_START + timedelta(hours=hour) for hour in range(5)]
    assert [row[1:7] for row in to_sorted_tuples(versions_df)] == [
        (1, event_times[0], event_times[2], 2, False, "A"),
        (2, event_times[2], event_times[2], 1, False, "B"),
        (3, event_times[2], event_times[4], 2, True, None),
        (4, event_times[4], None, 1, False, "A"),
    ]


def test_change_set_lists_operations_and_changed_fields(run):
    feed = [
        make_message(1, "1", 0, nom_naissance=" vidal"),
        make_message(2, "2", 0, nom_naissance="Vidal", date_deces="2024-01-01"),
        make_message(3, "3", 0, withdrawn=True),
        make_message(4, "4", 0, nom_naissance="New"),
    ]
    changes_df = run(
        updates.gold_change_set, patients=list(map(record, "123")), patient_feed=feed
    )
    assert [(*row[:3], bool(row[3])) for row in to_sorted_tuples(changes_df)] == [
        (2, "update", "active,deceasedDateTime", True),
        (3, "delete", None, False),
        (4, "create", None, True),
    ]


def test_change_transactions_upsert_valid_resource_then_delete_it(spark, run, tmp_path):
    def collect_bundle_entries(*feed):
        bundles_df = run(
            updates.fhir_change_transactions,
            adresses=[("2", "1 rue A")],
            patient_feed=feed,
        )
        return [
            entry
            for bundle in bundles_df.collect()
            for entry in json.loads(bundle.json)["entry"]
        ]

    created = make_message(1, "2", 0, nom_naissance="New")
    withdrawn = make_message(2, "2", 1, withdrawn=True)
    (put_entry,) = collect_bundle_entries(created)
    resource_df = create_local_table(
        spark, [(2, json.dumps(put_entry["resource"]))], "id int, json string"
    )
    assert (
        put_entry["resource"]["address"][0]["line"] == ["1 RUE A"]
        and validate_profile(resource_df, "id", "json").isEmpty()
    )
    delete_entries = [{"request": {"method": "DELETE", "url": "Patient/2"}}]
    assert (
        collect_bundle_entries(created, withdrawn)
        == collect_bundle_entries(created, withdrawn)
        == delete_entries
    )
    assert len(list((tmp_path / "transactions/deliveries").iterdir())) == 2


def test_remerge_deletes_persons_merged_on_or_after_cutoff(run):
    crosswalk = [
        ("2", "DEPRECIE", "1", "01/01/2024"),
        ("3", "DEPRECIE", "1", "2023-12-31"),
        ("4", "DEPRECIE", "1"),
    ]
    crosswalk += [("5", "DEPRECIE", principal, "2024-06-01") for principal in "76"]
    patients = list(map(record, "12345"))
    changes_df = run(
        updates.crosswalk_remerge,
        patients=patients,
        identifiants_ipp=crosswalk,
        adresses=[("2", "a")],
    )
    assert to_sorted_tuples(changes_df.drop("json")) == [
        *[(1, "update", None), (2, "delete", 1), (5, "delete", 6)],
        *[(6, "create", None), (7, "create", None)],
    ]


@pytest.mark.parametrize(
    "plan, folder",
    [
        (updates.silver_feed_upsert, "fed"),
        (streams.stream_fhir_upserts, "streams/documents"),
    ],
)
def test_messages_without_valid_ipp_are_quarantined_once(
    spark, run, tmp_path, plan, folder
):
    feed = [
        make_message(1, "x", 0),
        make_message(2, "7", 1),
        make_message(3, None, 2),
        make_message(1, "x", 0),
    ]
    assert run(plan, patient_feed=feed).count() == 1
    quarantined_df = open_message_quarantine(
        spark, f"{tmp_path}/{folder}/quarantine"
    ).read()
    assert to_sorted_tuples(quarantined_df.select("message_id", "ipp")) == [
        (1, "x"),
        (3, None),
    ]


def test_match_weights_after_one_em_iteration(run):
    patients = [
        record(1, "Été", "Ana"),
        record(1, "Old", "Eva", sex="F"),
        record(2, "ETE", "ana", sex="F"),
    ]
    pairs = [(0, None, "1", "2"), (1, True, "1", "9")]
    weights_df = run(
        matching.match_weights_em, 1, patients=patients, reviewed_pairs=pairs
    )
    # Three agreements and one disagreement give odds of 9 * 9 * 9 / 9.
    p_match = 81 / 82
    agreement_stats = (
        (p_match + 1) / (p_match + 2),
        (2 - p_match) / (3 - p_match),
        (p_match + 1) / 3,
        1,
    )
    expected = {"birth": (1 / (p_match + 2), 1 / (3 - p_match), (p_match + 1) / 3, 0)}
    expected |= dict.fromkeys(["family", "given", "sex"], agreement_stats)
    assert {
        field: pytest.approx(tuple(stats))
        for field, *stats in to_sorted_tuples(weights_df)
    } == expected


def test_backtest_reports_recall_of_known_merges(run, stored):
    names = {1: "Vidal", 2: "Vidal", 3: "Vidale", 4: "Vidalee", 5: "Blanc"}
    patients = [
        record(ipp, name, "Ana", "2000-01-01") for ipp, name in names.items()
    ] + [record(6)]
    crosswalk = [
        (ipp, None, principal)
        for ipp, principal in ["21", "12", "41", "51", "61", "91", "33"]
    ]
    metrics_df = run(
        matching.duplicate_search_backtest,
        patients=patients,
        identifiants_ipp=crosswalk,
    )
    assert to_sorted_tuples(metrics_df) == [
        (0, 1, 4, 1, 0.25),
        (1, 4, 4, 1, 0.25),
        (2, 6, 4, 2, 0.5),
    ]
    assert stored("reports/missed_merges") == [(1, 5, True), (1, 6, False)]
