"""DuckDB SQL for the plans in ``quality``, including exact equivalents of the approximate plans."""

from chartfold.plans.gold_sql import GOLD, attach_persons_sql
from chartfold.plans.silver_sql import (
    RELATIONS,
    SILVER,
    date_format_sql,
    day,
    number,
    opposition,
    sex,
    status,
)
from chartfold.sources.schemas import SOURCES

_SOURCE_COLUMNS = [
    (source.name, column) for source in SOURCES for column in source.columns
]
_DATE_COLUMNS = [
    (table, column) for table, column in _SOURCE_COLUMNS if column.startswith("date_")
]
_COLUMN_PARSERS = {
    "ipp": number,
    "ipp_principal": number,
    "sexe": sex,
    "statut": status,
    "opposition": opposition,
}
_COLUMN_PARSERS.update({column: day for _, column in _DATE_COLUMNS})

_GOLD_ITEMS = {
    "patients": "count(*)",
    "adresses": "coalesce(sum(len(address)), 0)::BIGINT",
    "opposition_recherche": "count(*) FILTER (opposed)",
}

RECONCILIATION = f"WITH {GOLD} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, count(*) AS source_rows, count(*) - count(ipp) AS no_number_rows,
               count(ipp) FILTER (reaches) AS attached_rows, count(ipp) FILTER (NOT reaches) AS unattached_rows,
               (SELECT {count_expr} FROM persons) AS gold_items
        FROM (SELECT ipp,
                     ipp IN (SELECT ipp FROM {attach_persons_sql(RELATIONS[table])}
                             SEMI JOIN masters USING (patient_id)) AS reaches
              FROM {RELATIONS[table]})"""
    for table, count_expr in _GOLD_ITEMS.items()
)

_PERSON_COLUMNS = "patient_id family given gender birth_date death_date active address opposed".split()
_PROFILED_COLUMNS = [
    *[("bronze", table, table, column) for table, column in _SOURCE_COLUMNS],
    *[("silver", table, RELATIONS[table], column) for table, column in _SOURCE_COLUMNS],
    ("silver", "identifiants_ipp", "crosswalk", "is_deprecated"),
    *[("gold", "gold_persons", "persons", column) for column in _PERSON_COLUMNS],
]

NULL_PROFILE = f"WITH {GOLD} " + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (trim({column}::VARCHAR, ' ') = if(typeof({column}) = 'VARCHAR', '', '[]'))
                   AS blank_count
        FROM {relation}"""
    for layer, dataset, relation, column in _PROFILED_COLUMNS
)

NULLIFIED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL AND {_COLUMN_PARSERS[column](column)} IS NULL GROUP BY {column}"""
    for table, column in _SOURCE_COLUMNS
    if column in _COLUMN_PARSERS
)

DATE_FORMAT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name,
               CASE WHEN written IS NULL THEN 'missing' WHEN iso IS NULL THEN 'unreadable'
                    ELSE {date_format_sql("written")} END AS date_form,
               count(*) AS row_count, min(iso) AS earliest, max(iso) AS latest
        FROM (SELECT {column} AS written, {day(column)} AS iso FROM {table}) GROUP BY date_form"""
    for table, column in _DATE_COLUMNS
)

INCONSISTENT_DATES = f"""
WITH {GOLD},
events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT 'adresses' AS dataset, ipp, date_debut AS happened FROM places
          UNION ALL SELECT 'opposition_recherche', ipp, date_recueil FROM answers)),
breaches (dataset, ipp, rule_name) AS (
    SELECT 'patients', ipp, 'death_before_birth' FROM records WHERE date_deces < date_naissance
    UNION ALL SELECT 'patients', ipp, 'validity_before_birth' FROM records WHERE date_fin_validite < date_naissance
    UNION ALL SELECT 'patients', ipp, 'future' FROM records
              WHERE date_naissance > '2025-01-01' OR date_deces > '2025-01-01'
    UNION ALL SELECT 'adresses', ipp, 'end_before_start' FROM places WHERE date_fin < date_debut
    UNION ALL SELECT 'identifiants_ipp', ipp, 'future' FROM crosswalk WHERE date_modification > '2025-01-01'
    UNION ALL SELECT dataset, ipp, 'future' FROM events WHERE happened > '2025-01-01'
    UNION ALL SELECT dataset, ipp, 'outside_life' FROM {attach_persons_sql("events")} JOIN masters USING (patient_id)
              WHERE happened < date_naissance OR happened > date_deces GROUP BY dataset, ipp, id)
SELECT dataset, ipp, rule_name, count(*) AS row_count FROM breaches WHERE ipp IS NOT NULL GROUP BY ALL"""

INVALID_POSTAL_CODES = f"""
WITH {SILVER},
codes AS (
    SELECT ville AS city, code_postal AS postal_code, count(*) AS row_count,
           coalesce(regexp_full_match(code_postal, '[0-9]{{5}}'), false) AS sound
    FROM places WHERE coalesce(pays, 'FRANCE') = 'FRANCE' AND ville != '' GROUP BY ville, code_postal)
SELECT city, postal_code, if(postal_code IS NULL, 'missing', 'malformed') AS problem, row_count,
       (SELECT first(s.postal_code ORDER BY s.row_count DESC, s.postal_code) FROM codes s
        WHERE s.sound AND s.city = c.city) AS suggested_code
FROM codes c WHERE NOT sound"""

NATIONAL_ID_VALIDATION_RESULTS = f"""
WITH {GOLD}
SELECT patient_id, id_value,
       CASE WHEN NOT well_formed THEN 'format' WHEN NOT is_valid THEN 'check_key'
            WHEN sexe = 'H' AND id_value[1] != '1' OR sexe = 'F' AND id_value[1] != '2' THEN 'sex'
            WHEN id_value[2:5] != strftime(date_naissance::DATE, '%y%m') THEN 'birth' ELSE 'ok' END AS verdict,
       count(*) OVER (PARTITION BY id_value) AS holder_count
FROM (SELECT DISTINCT patient_id, id_value, well_formed, is_valid FROM {attach_persons_sql("ids")} WHERE is_national)
JOIN masters USING (patient_id)"""

CROSSWALK_ANOMALIES = f"""
WITH {SILVER},
listed AS (
    SELECT *, coalesce(ipp_principal, ipp) AS target, target != ipp AS redirects FROM crosswalk WHERE ipp IS NOT NULL)
SELECT ipp, 'repeated' AS anomaly FROM listed GROUP BY ipp HAVING count(*) > 1
UNION SELECT ipp, 'conflicting' FROM listed GROUP BY ipp HAVING count(DISTINCT target) > 1
UNION SELECT ipp, 'deprecated_alone' FROM listed WHERE is_deprecated AND NOT redirects
UNION SELECT ipp, 'live_redirect' FROM listed WHERE NOT is_deprecated AND redirects
UNION SELECT ipp, 'unknown_principal' FROM listed WHERE redirects AND target NOT IN (SELECT ipp FROM listed)
UNION SELECT ipp, 'chain' FROM listed WHERE redirects AND target IN (SELECT ipp FROM listed WHERE redirects)
UNION SELECT ipp, 'unknown_status' FROM listed WHERE statut IS NULL"""

ORPHANS = f"""
WITH {GOLD},
filed AS (SELECT 'adresses' AS dataset, ipp, NULL AS opposition FROM places
          UNION ALL SELECT 'opposition_recherche', ipp, opposition FROM answers)
SELECT dataset, ipp, count(*) AS row_count, ipp IN (SELECT ipp FROM crosswalk WHERE ipp IS NOT NULL) AS in_crosswalk,
       bool_or(opposition IS NOT DISTINCT FROM 'O') AS holds_opposition
FROM filed
WHERE ipp IS NOT NULL AND ipp NOT IN (SELECT ipp FROM {attach_persons_sql("filed")} SEMI JOIN ranked USING (patient_id))
GROUP BY dataset, ipp"""

NAMELESS_PERSONS = f"""
WITH {GOLD},
others AS (
    SELECT patient_id, count(*) AS record_count, min(nullif(nom_naissance, '')) AS other_name FROM ranked GROUP BY ALL)
SELECT patient_id, ipp AS source_ipp, record_count, other_name, coalesce(len(address), 0)::INT AS address_count,
       coalesce(flags.opposed, false) AS opposed
FROM ranked JOIN others USING (patient_id) LEFT JOIN address_lists USING (patient_id) LEFT JOIN flags USING (patient_id)
WHERE place = 1 AND nom_naissance IS NULL"""

DUPLICATE_RECORDS = f"""
WITH {SILVER},
counted AS (SELECT ipp, count(*) AS record_count FROM records GROUP BY ipp HAVING count(*) > 1),
as_given AS (
    SELECT ipp, count(*) AS raw_variants
    FROM (SELECT DISTINCT * REPLACE ({number("ipp")} AS ipp) FROM patients) GROUP BY ipp),
as_cleaned AS (
    SELECT ipp, count(*) AS clean_variants, count(*) FILTER (age = 1) AS latest_variants
    FROM (SELECT ipp, rank() OVER (PARTITION BY ipp ORDER BY coalesce(date_fin_validite, '9999-12-31') DESC) AS age
          FROM (SELECT DISTINCT * FROM records))
    GROUP BY ipp)
SELECT ipp, record_count, raw_variants, clean_variants,
       CASE WHEN raw_variants = 1 THEN 'copies' WHEN clean_variants = 1 THEN 'respellings'
            WHEN latest_variants = 1 THEN 'versions' ELSE 'conflict' END AS kind
FROM counted JOIN as_given USING (ipp) JOIN as_cleaned USING (ipp)"""

MERGE_CONFLICTS = f"WITH {GOLD} " + " UNION ALL ".join(
    f"""SELECT patient_id, '{column}' AS trait, count(*) AS value_count, masters.{column} AS kept_value,
               first(seen ORDER BY times DESC, seen) AS commonest_value
        FROM (SELECT patient_id, {column} AS seen, count(*) AS times FROM ranked WHERE {column} != '' GROUP BY ALL)
        JOIN masters USING (patient_id)
        WHERE patient_id IN (SELECT patient_id FROM ranked GROUP BY patient_id HAVING count(DISTINCT ipp) > 1)
        GROUP BY patient_id, masters.{column} HAVING count(*) > 1"""
    for column in ("nom_naissance", "date_naissance", "sexe", "date_deces")
)

CONFLICTING_ANSWERS = f"""
WITH {GOLD}
SELECT patient_id, count(*) FILTER (opposition = 'O') AS opposed_rows,
       count(*) FILTER (opposition = 'N') AS accepted_rows,
       max(date_recueil) FILTER (opposition = 'O') AS last_opposed,
       max(date_recueil) FILTER (opposition = 'N') AS last_accepted,
       CASE last_accepted > last_opposed WHEN true THEN 'N' WHEN false THEN 'O' ELSE 'undated' END AS latest_answer
FROM person_answers GROUP BY patient_id HAVING count(DISTINCT opposition) = 2"""

EXACT_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name, count({column}) AS filled_rows,
               count(DISTINCT {column}) AS distinct_values
        FROM {table}"""
    for table, column in _SOURCE_COLUMNS
)

EXACT_ROWS_PER_NUMBER = f"WITH {SILVER} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, ipp, count(*) AS row_count, sum(count(*)) OVER () AS numbered_rows
        FROM {RELATIONS[table]} WHERE ipp IS NOT NULL GROUP BY ipp"""
    for table in ("patients", "adresses", "opposition_recherche")
)

SORTED_DELAYS = """
SELECT site, list_sort(list((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)) AS delays
FROM (SELECT DISTINCT * FROM patient_feed) GROUP BY site"""
