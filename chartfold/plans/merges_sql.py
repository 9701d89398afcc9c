"""DuckDB SQL for the plans in ``merges``, using recursive CTEs to traverse one link at a time."""

from chartfold.plans.gold_sql import CONSOLIDATION, GOLD, IPP_SYSTEM, NARRATIVE
from chartfold.plans.silver_sql import SILVER, number

CHAIN_ROOTS = f"""
WITH RECURSIVE {SILVER},
successors AS (
    SELECT ipp, first(ipp_principal ORDER BY date_modification DESC NULLS LAST, ipp_principal) AS successor
    FROM crosswalk WHERE ipp != ipp_principal GROUP BY ipp),
walks (trail) AS (
    SELECT DISTINCT [ipp] FROM (SELECT unnest([ipp, ipp_principal]) AS ipp FROM crosswalk) WHERE ipp IS NOT NULL
    UNION ALL
    SELECT list_append(trail, successor) FROM walks JOIN successors ON ipp = trail[-1] WHERE successor NOT IN trail)
SELECT trail[1] AS ipp, if(successor IS NULL, trail[-1], list_min(trail[list_position(trail, successor):])) AS root_ipp,
       (list_position(trail, root_ipp) - 1)::INT AS hops, successor IS NOT NULL AS cyclic
FROM walks LEFT JOIN successors ON successors.ipp = trail[-1] WHERE successor IS NULL OR successor IN trail"""

CHAINED_DOCUMENTS = f"""
WITH {SILVER},
links AS (
    SELECT ipp, root_ipp AS person, bool_and(is_deprecated) AS deprecated
    FROM crosswalk JOIN ({CHAIN_ROOTS}) USING (ipp) GROUP BY ALL),
{CONSOLIDATION}
SELECT * FROM documents"""

REPAIRED_CROSSWALK = f"""
WITH {SILVER},
roots AS (SELECT *, if(hops > 0, 'DEPRECIE', 'ACTIF') AS due_status FROM ({CHAIN_ROOTS}))
SELECT r.ipp, due_status AS statut, nullif(root_ipp, r.ipp) AS ipp_principal,
       max(date_modification) AS date_modification, root_ipp != r.ipp AS is_deprecated,
       if(count(c.ipp) = 0, 'added', concat_ws(',',
           if(count(*) > 1, 'deduplicated', NULL),
           if(bool_or(coalesce(c.ipp_principal, c.ipp) != root_ipp), 'repointed', NULL),
           if(bool_or(c.statut IS DISTINCT FROM due_status), 'status', NULL))) AS repairs
FROM roots r LEFT JOIN crosswalk c ON c.ipp = r.ipp GROUP BY r.ipp, root_ipp, due_status"""

REDIRECTS = f"""
WITH RECURSIVE {GOLD},
steps AS (SELECT ipp, person FROM links ANTI JOIN masters ON patient_id = ipp WHERE ipp != person),
reach (ipp, person) AS (FROM steps UNION SELECT r.ipp, s.person FROM reach r JOIN steps s ON s.ipp = r.person)
SELECT ipp, min(person) AS replaced_by, count(*) > 1 AS ambiguous,
       to_json({{'resourceType': 'Patient', 'id': ipp::VARCHAR, 'text': {NARRATIVE},
                'identifier': [{{'use': 'old', 'system': {IPP_SYSTEM}, 'value': ipp::VARCHAR}}], 'active': false,
                'link': [{{'other': {{'reference': 'Patient/' || min(person)}},
                          'type': if(count(*) = 1, 'replaced-by', 'seealso')}}]}})::VARCHAR AS json
FROM reach JOIN masters ON patient_id = person GROUP BY ipp"""

NUMBER_CLUSTERS = f"""
WITH RECURSIVE {GOLD},
holders AS (SELECT DISTINCT ipp, id_value FROM ids WHERE is_national AND is_valid),
ties (a, b) AS (
    SELECT ipp, ipp_principal FROM crosswalk UNION SELECT ipp_principal, ipp FROM crosswalk
    UNION SELECT one.ipp, other.ipp FROM holders one JOIN holders other USING (id_value)),
numbers AS (SELECT ipp FROM records UNION SELECT {number("ipp")} FROM external_ids UNION SELECT a FROM ties),
reach (ipp, reached) AS (
    SELECT ipp, ipp FROM numbers WHERE ipp IS NOT NULL
    UNION SELECT ipp, b FROM reach JOIN ties ON a = reached WHERE b IS NOT NULL)
SELECT ipp, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ipp"""

MISSED_OPPOSITIONS = f"""
WITH RECURSIVE {GOLD},
ties (a, b) AS (SELECT ipp, ipp_principal FROM crosswalk UNION SELECT ipp_principal, ipp FROM crosswalk),
opposing AS (SELECT DISTINCT ipp FROM answers WHERE opposition = 'O' AND ipp IS NOT NULL),
walks (trail) AS (
    SELECT [patient_id] FROM persons WHERE NOT opposed
    UNION ALL
    SELECT list_append(trail, b) FROM walks JOIN ties ON a = trail[-1]
    WHERE b NOT IN trail AND a NOT IN (FROM opposing))
SELECT DISTINCT ON (patient_id) trail[1] AS patient_id, ipp AS opposing_ipp, (len(trail) - 1)::INT AS distance
FROM walks JOIN opposing ON ipp = trail[-1] ORDER BY distance, opposing_ipp"""

NUMBERS_AFTER_VERDICTS = f"""
WITH RECURSIVE
reviewed AS (SELECT {number("ipp_a")} AS a, {number("ipp_b")} AS b, same_person FROM reviewed_pairs),
verdicts AS (
    SELECT a, b, bool_and(same_person) AS confirmed
    FROM (FROM reviewed UNION ALL SELECT b, a, same_person FROM reviewed)
    WHERE a != b AND same_person IS NOT NULL GROUP BY a, b),
declared AS (SELECT *, {number("ipp")} AS a, {number("ipp_principal")} AS b FROM identifiants_ipp),
remaining AS (SELECT * EXCLUDE (a, b) FROM declared ANTI JOIN (FROM verdicts WHERE NOT confirmed) USING (a, b)),
chains AS (WITH identifiants_ipp AS (FROM remaining) FROM ({CHAIN_ROOTS})),
numbers AS (SELECT unnest([a, b]) AS ipp FROM declared UNION SELECT unnest([a, b]) FROM reviewed),
roots AS (SELECT ipp, coalesce(root_ipp, ipp) AS root FROM numbers LEFT JOIN chains USING (ipp) WHERE ipp IS NOT NULL),
ties AS (
    SELECT one.root AS a, other.root AS b, confirmed
    FROM verdicts JOIN roots one ON one.ipp = verdicts.a JOIN roots other ON other.ipp = verdicts.b),
reach (root, reached) AS (
    SELECT root, root FROM roots UNION SELECT root, b FROM reach JOIN ties ON a = reached WHERE confirmed),
united AS (SELECT root, list(reached) AS members FROM reach GROUP BY root)
SELECT ipp, if(disputed, root, list_min(members)) AS patient_id, disputed
FROM roots JOIN (SELECT *, EXISTS (FROM ties WHERE NOT confirmed AND a IN members AND b IN members) AS disputed
                 FROM united) USING (root)"""
