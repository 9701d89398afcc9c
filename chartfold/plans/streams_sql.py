"""DuckDB SQL for the results of the plans in ``streams`` once all input has been processed."""

from chartfold.plans.bronze_sql import LANDING
from chartfold.plans.gold_sql import GOLD, attach_persons_sql
from chartfold.plans.updates_sql import FEED_CTES, RECORD_COLUMNS

LANDED_FILES = f"""
WITH {LANDING}
SELECT dataset, file_name, count(DISTINCT line_id) AS record_count, count(*) - count(field) AS null_values,
       coalesce(sum(len(field)), 0)::BIGINT AS char_count
FROM (SELECT dataset, file_name, line_id, unnest(field_values) AS field FROM landed) GROUP BY dataset, file_name"""

ADDRESS_LISTS = f"WITH {GOLD} SELECT patient_id, address, len(address)::INT AS address_count FROM address_lists"

OPPOSITION_REGISTER = f"""
WITH {GOLD}
SELECT patient_id, min(date_recueil) AS first_opposed, max(date_recueil) AS last_opposed
FROM person_answers WHERE opposition = 'O' GROUP BY patient_id"""

ATTACHED_MESSAGES = f"""
WITH {FEED_CTES} SELECT message_id, patient_id, sent_at, withdrawn, {RECORD_COLUMNS} FROM {attach_persons_sql("messages")}"""

DOCUMENT_UPSERTS = f"""
WITH {FEED_CTES}
SELECT patient_id, d.json, d.json IS NULL AS deleted, last_sent_at
FROM (SELECT patient_id, max(sent_at) AS last_sent_at FROM {attach_persons_sql("messages")} GROUP BY patient_id)
LEFT JOIN fed_documents d USING (patient_id)"""

FEED_QUALITY = f"""
WITH {FEED_CTES}
SELECT sent_at::DATE AS sent_day, site, count(*) AS messages,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_messages,
       count(*) FILTER (withdrawn) AS withdrawals, count(*) FILTER (ipp IS NULL) AS bad_numbers,
       count(*) FILTER (NOT withdrawn AND coalesce(nom_naissance, '') = '') AS nameless,
       count(*) FILTER (NOT withdrawn AND date_naissance IS NULL) AS no_birth_date
FROM messages GROUP BY sent_day, site"""

IDENTITY_ALERTS = f"""
WITH {FEED_CTES}
SELECT message_id, ipp, sent_at, lag(message_id) OVER sending AS previous_message_id,
       concat_ws(',', if(date_naissance != lag(date_naissance) OVER sending, 'date_naissance', NULL),
                      if(nom_naissance != lag(nom_naissance) OVER sending, 'nom_naissance', NULL),
                      if(sexe != lag(sexe) OVER sending, 'sexe', NULL)) AS changed_traits
FROM messages WHERE NOT withdrawn AND ipp IS NOT NULL AND received_at <= sent_at + INTERVAL 24 HOURS
WINDOW sending AS (PARTITION BY ipp ORDER BY sent_at, message_id) QUALIFY contains(changed_traits, ',')"""
