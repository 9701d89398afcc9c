"""DuckDB SQL for the plans in ``matching`` whose results are exact."""

from chartfold.plans.exchange_sql import PARTNER_PATIENTS
from chartfold.plans.gold_sql import GOLD
from chartfold.plans.silver_sql import SILVER, fold, number

COMPARABLE_PERSONS = f"""
WITH {GOLD}
SELECT patient_id, date_naissance, {fold("nom_naissance")} AS family_key, {fold("prenoms[1]")} AS given_key
FROM masters WHERE date_naissance IS NOT NULL AND family_key != '' AND given_key NOT IN ('', 'UNKNOWN')"""

NEAR_NAME_PAIRS = f"""
WITH comparable AS ({COMPARABLE_PERSONS})
SELECT a.patient_id AS patient_a, b.patient_id AS patient_b,
       levenshtein(a.family_key, b.family_key)::INT AS family_distance,
       levenshtein(a.given_key, b.given_key)::INT AS given_distance
FROM comparable a JOIN comparable b ON a.date_naissance = b.date_naissance AND a.patient_id < b.patient_id
WHERE least(family_distance, given_distance) = 0 AND greatest(family_distance, given_distance) <= 2"""

SEARCH_RECALL = f"""
WITH merges AS (SELECT {number("ipp")} AS a, {number("ipp_principal")} AS b FROM main.identifiants_ipp),
identifiants_ipp AS (FROM main.identifiants_ipp LIMIT 0),
alone AS (WITH {GOLD} SELECT patient_id FROM masters),
known AS (
    SELECT DISTINCT least(a, b) AS patient_a, greatest(a, b) AS patient_b
    FROM merges WHERE a != b AND a IN (FROM alone) AND b IN (FROM alone)),
candidates AS (SELECT *, greatest(family_distance, given_distance) AS distance FROM ({NEAR_NAME_PAIRS}))
SELECT max_distance, (SELECT count(*) FROM candidates WHERE distance <= max_distance) AS candidate_pairs,
       (SELECT count(*) FROM known) AS known_pairs, found_pairs,
       found_pairs / nullif((SELECT count(*) FROM known), 0) AS recall
FROM (SELECT *, (SELECT count(*) FROM candidates NATURAL JOIN known WHERE distance <= max_distance) AS found_pairs
      FROM (VALUES (0), (1), (2)) distances (max_distance))"""

MATCHED_RESOURCES = f"""
SELECT partner, resource_id, count(c.patient_id) AS candidate_count,
       if(candidate_count = 1, min(c.patient_id), NULL) AS patient_id,
       CASE candidate_count WHEN 0 THEN 'new' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome
FROM ({PARTNER_PATIENTS}) r LEFT JOIN ({COMPARABLE_PERSONS}) c
  ON family_key = {fold("r.family")} AND given_key = {fold("r.given[1]")} AND date_naissance = birth_date
GROUP BY partner, resource_id"""

PAIR_AGREEMENTS = f"""
WITH {SILVER},
traits AS (
    SELECT DISTINCT ipp, nullif({fold("nom_naissance")}, '') AS family, nullif({fold("prenoms[1]")}, '') AS given,
           date_naissance AS birth, sexe AS sex
    FROM records)
SELECT pair_id, same_person, least(a.ipp, b.ipp) AS smaller_number,
       [coalesce(agrees, false) FOR agrees IN [bool_or(a.family = b.family), bool_or(a.given = b.given),
                                               bool_or(a.birth = b.birth), bool_or(a.sex = b.sex)]] AS pattern
FROM reviewed_pairs JOIN traits a ON a.ipp = {number("ipp_a")} JOIN traits b ON b.ipp = {number("ipp_b")}
GROUP BY pair_id, same_person, smaller_number"""


def _likelihood_sql(probs_col: str) -> str:
    return " * ".join(
        f"if(pattern[{i}], {probs_col}[{i}], 1 - {probs_col}[{i}])" for i in range(1, 5)
    )


def _agreement_probabilities_sql(weight_expr: str) -> str:
    smoothing_template = "(coalesce(sum({0}) FILTER (pattern[{1}]), 0) + 1) / (coalesce(sum({0}), 0) + 2)"
    return (
        f"[{', '.join(smoothing_template.format(weight_expr, i) for i in range(1, 5))}]"
    )


AGREEMENT_WEIGHTS = f"""
WITH RECURSIVE compared AS MATERIALIZED ({PAIR_AGREEMENTS}),
fit (iteration, prior, ms, us) AS (
    SELECT 0, 0.5::DOUBLE, [0.9, 0.9, 0.9, 0.9]::DOUBLE[], [0.1, 0.1, 0.1, 0.1]::DOUBLE[]
    UNION ALL
    SELECT iteration + 1, (coalesce(sum(w), 0) + 1) / (count(w) + 2), {_agreement_probabilities_sql("w")}, {_agreement_probabilities_sql("1 - w")}
    FROM (SELECT iteration, pattern, prior * {_likelihood_sql("ms")} AS as_match,
                 if(pattern IS NULL, NULL, as_match / (as_match + (1 - prior) * {_likelihood_sql("us")})) AS w
          FROM fit LEFT JOIN compared ON true WHERE iteration < 20)
    GROUP BY iteration)
SELECT trait, ms[place] AS m, us[place] AS u, prior AS match_share,
       (SELECT count(*) FROM compared WHERE pattern[place]) AS agreeing_pairs
FROM fit, (VALUES ('family', 1), ('given', 2), ('birth', 3), ('sex', 4)) traits (trait, place) WHERE iteration = 20"""
