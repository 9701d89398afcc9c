"""DuckDB SQL for the plans in ``updates``, using full recomputation."""

from chartfold.plans.gold_sql import (
    CONSOLIDATION,
    GOLD,
    LINKS,
    attach_persons_sql,
    document_sql,
)
from chartfold.plans.silver_sql import clean_records_sql

_VALUE_COLUMNS = (
    "nom_naissance",
    "nom_usuel",
    "prenoms",
    "date_naissance",
    "sexe",
    "date_deces",
    "date_fin_validite",
)
RECORD_COLUMNS = ", ".join(("ipp", *_VALUE_COLUMNS))

_DISTINCT_MESSAGES = "(SELECT DISTINCT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM patient_feed)"

FEED_CTES = f"""{GOLD},
messages AS ({clean_records_sql(_DISTINCT_MESSAGES)}),
deciding AS (SELECT DISTINCT ON (ipp) * FROM messages WHERE ipp IS NOT NULL ORDER BY sent_at DESC, message_id DESC),
fed_records AS (
    SELECT {RECORD_COLUMNS}, message_id FROM deciding WHERE NOT withdrawn
    UNION ALL SELECT {RECORD_COLUMNS}, NULL FROM records ANTI JOIN deciding USING (ipp)),
fed_documents AS (WITH records AS (FROM fed_records), {CONSOLIDATION} SELECT * FROM documents)"""

RECORDS_AFTER_FEED = f"WITH {FEED_CTES} SELECT * FROM fed_records"
DOCUMENTS_AFTER_FEED = f"WITH {FEED_CTES} SELECT * FROM fed_documents"

_CHANGE_KIND = "CASE WHEN earlier.json IS NULL THEN 'create' WHEN later.json IS NULL THEN 'delete' ELSE 'update' END"

FEED_CHANGES = f"""
WITH {FEED_CTES}
SELECT patient_id, {_CHANGE_KIND} AS change_kind,
       if(change_kind = 'update', array_to_string(
           [member FOR member IN list_sort(list_distinct(json_keys(earlier.json) || json_keys(later.json)))
            IF json_extract(earlier.json, member) IS DISTINCT FROM json_extract(later.json, member)], ','), NULL
       ) AS changed_members, later.json
FROM documents earlier FULL JOIN fed_documents later USING (patient_id)
WHERE earlier.json IS DISTINCT FROM later.json"""

_CHANGES_WITH_LINE_LISTS = FEED_CHANGES.replace(
    document_sql(), document_sql(line="if(a.line IS NULL, NULL, [a.line])")
)

CHANGE_TRANSACTIONS = f"""
SELECT page_no, min(patient_id) AS first_id, max(patient_id) AS last_id, count(*)::INT AS entry_count,
       printf('{{"resourceType":"Bundle","id":"%d","type":"transaction","entry":[%s]}}',
              page_no, string_agg(entry, ',' ORDER BY patient_id)) AS json
FROM (SELECT patient_id, (row_number() OVER (ORDER BY patient_id) + 99) // 100 AS page_no,
             if(change_kind = 'delete', printf('{{"request":{{"method":"DELETE","url":"Patient/%d"}}}}', patient_id),
                printf('{{"resource":%s,"request":{{"method":"PUT","url":"Patient/%d"}}}}', json, patient_id)) AS entry
      FROM ({_CHANGES_WITH_LINE_LISTS}))
GROUP BY page_no"""

MERGE_CHANGES = f"""
WITH {GOLD},
old_rows AS (FROM crosswalk WHERE date_modification IS NULL OR date_modification < '2024-01-01'),
earlier AS (WITH crosswalk AS (FROM old_rows), {LINKS}, {CONSOLIDATION} SELECT * FROM documents),
heirs AS (SELECT ipp, min(person) AS heir FROM links JOIN documents ON patient_id = person GROUP BY ipp)
SELECT patient_id, {_CHANGE_KIND} AS change_kind, if(change_kind = 'delete', heir, NULL) AS replaced_by, later.json
FROM earlier FULL JOIN documents later USING (patient_id) LEFT JOIN heirs ON ipp = patient_id
WHERE earlier.json IS DISTINCT FROM later.json"""

RECORD_VERSIONS = f"""
WITH {FEED_CTES},
states AS (
    SELECT ipp, sent_at, message_id,
           struct_pack(withdrawn, {", ".join(f"{name} := if(withdrawn, NULL, {name})" for name in _VALUE_COLUMNS)}) AS state
    FROM messages WHERE ipp IS NOT NULL),
versions AS (
    SELECT ipp, version_no, min(sent_at) AS valid_from, count(*) AS message_count, any_value(state) AS state
    FROM (SELECT *, count(*) FILTER (differs) OVER (PARTITION BY ipp ORDER BY sent_at, message_id) AS version_no
          FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY ipp ORDER BY sent_at, message_id)
                          AS differs
                FROM states))
    GROUP BY ipp, version_no)
SELECT ipp, version_no::INT AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY ipp ORDER BY versions.version_no) AS valid_to, message_count, unnest(state)
FROM versions"""

ERASURE_COUNTS = f"""
WITH {GOLD},
expired AS (SELECT patient_id FROM persons WHERE death_date < '2015-01-01'),
held AS (
    SELECT 'patients' AS dataset, ipp FROM records UNION ALL SELECT 'adresses', ipp FROM places
    UNION ALL SELECT 'opposition_recherche', ipp FROM answers),
staying AS (SELECT ipp FROM {attach_persons_sql("held")} WHERE patient_id NOT IN (FROM expired))
SELECT dataset, ipp, count(*) FILTER (NOT goes) AS kept_rows, count(*) FILTER (goes) AS erased_rows
FROM (SELECT dataset, ipp, ipp NOT IN (FROM staying) AS goes FROM held
      UNION ALL SELECT 'identifiants_ipp', ipp, coalesce(ipp_principal, ipp) IN (FROM expired) FROM crosswalk
      UNION ALL SELECT 'gold', patient_id, patient_id IN (FROM expired) FROM persons)
WHERE ipp IS NOT NULL GROUP BY dataset, ipp"""
