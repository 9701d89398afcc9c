"""DuckDB SQL for the plans in ``exchange``."""

from chartfold.plans.gold_sql import GOLD, document_sql
from chartfold.plans.silver_sql import day, fold


def _json_text(value: str, path: str) -> str:
    return f"if(json_type({value}, '$.{path}') = 'VARCHAR', json_extract_string({value}, '$.{path}'), NULL)"


def _json_has_text(value: str, path: str) -> str:
    return f"coalesce(trim({_json_text(value, path)}, ' ') != '', false)"


def _json_type(value: str, path: str) -> str:
    return f"coalesce(json_type({value}, '$.{path}'), 'NULL')"


def _filter_json_array(member: str, predicate: str = "true") -> str:
    return f"[e FOR e IN json_extract(doc, '$.{member}[*]') IF {predicate}]"


_OFFICIAL_NAMES = _filter_json_array(
    "name", f"{_json_text('e', 'use')} = 'official' AND {_json_has_text('e', 'family')}"
)

_VALIDATION_RULES = {
    "resource_type": f"{_json_text('doc', 'resourceType')} = 'Patient'",
    "id": f"regexp_full_match({_json_text('doc', 'id')}, '[A-Za-z0-9.-]{{1,64}}')",
    "identifier": f"""len({_filter_json_array("identifier")}) > 0
        AND len({_filter_json_array("identifier", f"NOT ({_json_has_text('e', 'system')} AND {_json_has_text('e', 'value')})")}) = 0""",
    "name": f"len({_OFFICIAL_NAMES}) > 0",
    "gender": f"""{_json_type("doc", "gender")} = 'NULL'
        OR {_json_text("doc", "gender")} IN ('male', 'female', 'other', 'unknown')""",
    "birth_date": f"""{_json_type("doc", "birthDate")} = 'NULL'
        OR {day(_json_text("doc", "birthDate"))} = {_json_text("doc", "birthDate")}""",
    "address": f"""{_json_type("doc", "address")} IN ('NULL', 'ARRAY')
        AND len({_filter_json_array("address", "json_type(e) IS DISTINCT FROM 'OBJECT'")}) = 0""",
    "address_line": f"""len({_filter_json_array("address", _json_type("e", "line") + " NOT IN ('NULL', 'ARRAY')")}) = 0""",
    "narrative": f"starts_with({_json_text('doc', 'text.div')}, '<div') AND ends_with({_json_text('doc', 'text.div')}, '</div>')",
    "reserved_url": f"""len({_filter_json_array("identifier", f"contains({_json_text('e', 'system')}, 'example.org')")})
        + len({_filter_json_array("extension", f"contains({_json_text('e', 'url')}, 'example.org')")}) = 0""",
}


def _validation_sql(table: str, column: str) -> str:
    violations = ", ".join(
        f"if({predicate}, NULL, '{rule}')"
        for rule, predicate in sorted(_VALIDATION_RULES.items())
    )
    return f"""(
        SELECT *, if(doc IS NULL, ['json'], [rule FOR rule IN [{violations}] IF rule IS NOT NULL]) AS broken,
               broken IN ([], ['address_line']) AS passes
        FROM (SELECT *, if(json_type(try_cast({column} AS JSON)) = 'OBJECT', try_cast({column} AS JSON), NULL) AS doc
              FROM {table}))"""


PARTNER_FINDINGS = f"SELECT line_id, unnest(broken) AS rule_name FROM {_validation_sql('partner_resources', 'json_line')}"

PARTNER_PATIENTS = f"""
SELECT partner, {_json_text("doc", "id")} AS resource_id, line_id, {_json_text("official", "family")} AS family,
       if({_json_type("official", "given")} = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(official, '$.given[*]')),
          json_extract_string(official, '$.given[*]'), NULL) AS given,
       {_json_text("doc", "gender")} AS gender, {_json_text("doc", "birthDate")} AS birth_date,
       json_extract_string(doc, '$.address[0].postalCode') AS postal_code,
       json_extract_string(doc, '$.address[0].city') AS city, len({_filter_json_array("address")})::INT AS address_count
FROM (SELECT *, ({_OFFICIAL_NAMES})[1] AS official FROM {_validation_sql("partner_resources", "json_line")} WHERE passes)
QUALIFY line_id = max(line_id) OVER (PARTITION BY partner, resource_id)"""

DOCUMENT_VALIDATION_RESULTS = f"""
WITH {GOLD}
SELECT patient_id, coalesce(array_to_string(broken, ','), '') AS broken_rules, passes AS published
FROM {_validation_sql("documents", "documents.json")}"""

_EXTENDED_DOCUMENT = document_sql(
    "further", "telecom", line="if(a.line IS NULL, NULL, [a.line])"
)

EXTENDED_DOCUMENTS = f"""
WITH {GOLD},
id_lists AS (
    SELECT patient_id, list({{'use': 'secondary', 'system': 'urn:example:' || lower(id_type), 'value': id_value}}
                            ORDER BY id_type, id_value) AS further
    FROM person_ids GROUP BY patient_id),
contact_lists AS (
    SELECT patient_id,
           list({{'system': contact_system, 'value': contact_value}} ORDER BY contact_system, contact_value) AS telecom
    FROM person_contacts GROUP BY patient_id)
SELECT patient_id, {_EXTENDED_DOCUMENT} AS json
FROM persons LEFT JOIN id_lists USING (patient_id) LEFT JOIN contact_lists USING (patient_id)"""

EXPORTED_RESOURCES = f"""
WITH {GOLD}
SELECT patient_id::VARCHAR AS id, active, family, given, gender, birth_date, death_date, address, opposed
FROM persons"""

FLAT_PERSONS = f"""
WITH {GOLD}
SELECT patient_id, nullif(family, '') AS family, array_to_string(given, ',') AS given_names, gender, birth_date,
       death_date, active, opposed, nullif(address[1].line, '') AS line,
       nullif(address[1].postalCode, '') AS postal_code,
       nullif(address[1].city, '') AS city, nullif(address[1].country, '') AS country,
       coalesce(len(address), 0)::INT AS address_count
FROM persons"""

BUNDLE_PAGES = f"""
WITH {GOLD}
SELECT page_no, min(patient_id) AS first_id, max(patient_id) AS last_id, count(*)::INT AS entry_count,
       '{{"resourceType":"Bundle","id":"' || page_no || '","type":"collection","entry":['
           || string_agg('{{"resource":' || paged.json || '}}', ',' ORDER BY patient_id) || ']}}' AS json
FROM (SELECT *, (row_number() OVER (ORDER BY patient_id) + 99) // 100 AS page_no FROM documents) paged
GROUP BY page_no"""


def _search_terms_sql(parameter: str, path: str, value: str = "item") -> str:
    """Return SQL that extracts one search parameter's terms from the JSON documents."""
    items_sql = f"SELECT patient_id, unnest(json_extract_string('[' || json || ']', '$[*].{path}')) AS item FROM extended"
    return f"SELECT {parameter} AS search_parameter, {value} AS search_value, patient_id FROM ({items_sql})"


_SEARCH_TERM_QUERIES = (
    _search_terms_sql("'family'", "name[*].family", fold("item")),
    _search_terms_sql("'given'", "name[*].given[*]", fold("nullif(item, 'UNKNOWN')")),
    _search_terms_sql("'address-city'", "address[*].city", fold("item")),
    _search_terms_sql("'address-postalcode'", "address[*].postalCode", fold("item")),
    _search_terms_sql("'gender'", "gender"),
    _search_terms_sql("'birthdate'", "birthDate"),
    _search_terms_sql("'death-date'", "deceasedDateTime"),
    _search_terms_sql("(item ->> 'system')", "telecom[*]", "(item ->> 'value')"),
    _search_terms_sql(
        "'identifier'",
        "identifier[*]",
        "(item ->> 'system') || '|' || (item ->> 'value')",
    ),
)

SEARCH_TERMS = f"""
WITH extended AS ({EXTENDED_DOCUMENTS})
SELECT *, count(*) OVER (PARTITION BY search_parameter, search_value) AS match_count
FROM ({" UNION ".join(_SEARCH_TERM_QUERIES)}) WHERE search_value != ''"""
