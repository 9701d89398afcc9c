"""Test FHIR resource validation and exchange job outputs. All resources are synthetic."""

import json
import re

from chartfold.fhir.profile import validate_profile
from chartfold.plans import exchange, exchange_sql, gold_sql
from chartfold.sources.tables import create_local_table
from tests.support import run_duckdb_query, read_text_lines, to_sorted_tuples


def narrative(content: str) -> dict:
    return {
        "text": {
            "status": "generated",
            "div": f'<div xmlns="http://www.w3.org/1999/xhtml">{content}</div>',
        }
    }


FULL_VALID_RESOURCE = {
    "id": "a-1",
    "meta": {"lastUpdated": "2020-02-29T10:00:00.5+01:00"},
    "identifier": [
        {
            "value": "1",
            "assigner": {"identifier": {"period": {"start": "2020-05", "end": "2020"}}},
        }
    ],
    "name": [
        {
            "given": ["Ana", None],
            "_given": [None, {"extension": [{"url": "urn:x", "valueCode": "a b"}]}],
        }
    ],
    "telecom": [{"system": "phone", "value": "0", "rank": 1}],
    "birthDate": "1980-02",
    "multipleBirthInteger": 2,
    "contact": [{"name": {"text": "B"}}],
    "contained": [
        {"resourceType": "Organization", "id": "o"},
        {"target": [{"reference": "#"}]},
    ],
    "managingOrganization": {"reference": "#o"},
    "extension": [
        {"url": "urn:x", "extension": [{"url": "y", "valueQuantity": {"value": 1.5}}]}
    ],
    **narrative('<p class="a">Ana &amp; <b>B</b></p>'),
}

VALIDATION_CASES = [
    (FULL_VALID_RESOURCE, []),
    ({"resourceType": "Person"}, [(".resourceType", "value_set")]),
    ({"nickname": "x"}, [(".nickname", "unknown_member")]),
    (
        {"gender": "F", "active": "true"},
        [(".active", "type"), (".gender", "value_set")],
    ),
    ({"gender": ["male"]}, [(".gender", "cardinality")]),
    (
        {"address": [{"line": ["a"]}, {"line": "b"}]},
        [(".address[1].line", "cardinality")],
    ),
    (
        {"birthDate": "1981-02-29", "id": "a b"},
        [(".birthDate", "format"), (".id", "format")],
    ),
    ({"deceasedDateTime": "2020-01-01T10:00:00"}, [(".deceasedDateTime", "format")]),
    (
        {"name": [{"family": ""}, "x"]},
        [(".name[0].family", "format"), (".name[1]", "type")],
    ),
    (
        {"name": [], "address": [{}], "gender": None},
        [(".address[0]", "ele-1"), (".gender", "ele-1"), (".name", "ele-1")],
    ),
    ({"deceasedBoolean": True, "deceasedDateTime": "2020"}, [("", "choice:deceased")]),
    ({"link": [{"type": "refer"}]}, [(".link[0]", "required:other")]),
    (
        {"telecom": [{"value": "0", "rank": 0}]},
        [(".telecom[0]", "cpt-2"), (".telecom[0].rank", "format")],
    ),
    ({"extension": [{"url": "urn:x"}]}, [(".extension[0]", "ext-1")]),
    ({"contact": [{"gender": "male"}]}, [(".contact[0]", "pat-1")]),
    ({"photo": [{"data": "AAAA"}]}, [(".photo[0]", "att-1")]),
    (
        {"name": [{"period": {"start": "2021-01-01", "end": "2020"}}]},
        [(".name[0].period", "per-1")],
    ),
    ({"contained": [{"id": "o", "contained": [{}]}]}, [("", "dom-2"), ("", "dom-3")]),
    (
        {"contained": [{"for": "#", "meta": {"versionId": "1", "security": [{}]}}]},
        [("", "dom-4"), ("", "dom-5")],
    ),
    (narrative("<p>open"), [(".text.div", "xhtml")]),
    (
        {"text": {"status": "generated", "div": "<div>no namespace</div>"}},
        [(".text.div", "xhtml")],
    ),
    (narrative("<script>x</script>"), [(".text.div", "txt-1")]),
    (narrative('<p onclick="x">y</p>'), [(".text.div", "txt-1")]),
    (narrative(" <br/> "), [(".text.div", "txt-2")]),
]


def test_each_violation_is_reported_at_its_path(spark):
    lines = [
        json.dumps({"resourceType": "Patient", **narrative("x"), **fields})
        for fields, _ in VALIDATION_CASES
    ]
    lines += ['{"resourceType":"Patient"}', "{} {}", "[]", None]
    expected = [
        (key, f"Patient{path}", rule, "error")
        for key, (_, violations) in enumerate(VALIDATION_CASES)
        for path, rule in violations
    ]
    expected.append((len(VALIDATION_CASES), "Patient", "dom-6", "warning"))
    expected += [
        (len(VALIDATION_CASES) + offset, "Patient", "json", "error")
        for offset in (1, 2, 3)
    ]
    resources_df = create_local_table(
        spark, list(enumerate(lines)), "key int, line string"
    )
    assert to_sorted_tuples(validate_profile(resources_df, "key", "line")) == expected


def test_generated_documents_fail_only_on_scalar_address_lines_and_invalid_strings(
    spark, odd_folder
):
    def find_violations(path, value):
        if isinstance(value, dict):
            return [
                violation
                for name, field_value in value.items()
                for violation in find_violations(f"{path}.{name}", field_value)
            ]
        if isinstance(value, list):
            return [
                violation
                for index, item in enumerate(value)
                for violation in find_violations(f"{path}[{index}]", item)
            ]
        is_invalid_string = isinstance(value, str) and re.search(
            r"\A\s*\Z|[\x00-\x08]", value, re.ASCII
        )
        rules = {"cardinality": path.endswith(".line"), "format": is_invalid_string}
        return [(path, rule) for rule, is_violated in rules.items() if is_violated]

    documents = run_duckdb_query(odd_folder, gold_sql.DOCUMENTS)
    expected = [
        (row["patient_id"], *violation, "error")
        for row in documents
        for violation in find_violations("Patient", json.loads(row["json"]))
    ]
    assert to_sorted_tuples(
        exchange.fhir_profile_validation(spark, odd_folder)
    ) == sorted(expected)


def test_conformance_check_routes_each_document_to_exactly_one_output(
    spark, odd_folder, tmp_path
):
    exchange.fhir_conformance_gate(spark, odd_folder, str(tmp_path))
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "gold/gate/quarantine")
    ).collect()
    assert quarantined_rows and all(
        "name" in row.broken_rules for row in quarantined_rows
    )
    output_documents = read_text_lines(tmp_path / "gold/gate/published") + [
        row.json for row in quarantined_rows
    ]
    assert sorted(output_documents) == sorted(
        row["json"] for row in run_duckdb_query(odd_folder, gold_sql.DOCUMENTS)
    )


def test_rejected_partner_lines_are_quarantined_unchanged(spark, odd_folder, tmp_path):
    exchange.fhir_load_lines(spark, odd_folder, str(tmp_path))
    rejected_sql = f"""SELECT line_id, json_line FROM partner_resources
        WHERE line_id IN (SELECT line_id FROM ({exchange_sql.PARTNER_FINDINGS}) WHERE rule_name != 'address_line')
        ORDER BY line_id"""
    quarantine_df = spark.read.parquet(str(tmp_path / "partners/quarantine"))
    expected = [
        tuple(row.values()) for row in run_duckdb_query(odd_folder, rejected_sql)
    ]
    assert to_sorted_tuples(quarantine_df.select("line_id", "json_line")) == expected


def test_bundles_contain_every_document_once_in_order(spark, odd_folder, tmp_path):
    pages = (
        exchange.fhir_bundle_pages(spark, odd_folder, str(tmp_path), page_size=7)
        .orderBy("page_no")
        .collect()
    )
    documents = [
        json.loads(row["json"])
        for row in run_duckdb_query(
            odd_folder, f"{gold_sql.DOCUMENTS} ORDER BY patient_id"
        )
    ]
    entries = [
        [entry["resource"] for entry in json.loads(page.json)["entry"]]
        for page in pages
    ]
    assert entries == [
        documents[start : start + 7] for start in range(0, len(documents), 7)
    ]
    assert sorted(read_text_lines(tmp_path / "exports/bundles/lines")) == sorted(
        page.json for page in pages
    )
