"""DuckDB SQL for the plans in ``research``."""

from chartfold.plans.gold_sql import GOLD

COHORT = f"""
WITH {GOLD},
homes AS (SELECT DISTINCT ON (patient_id) * FROM entries WHERE address_use = 'home' ORDER BY entry_no)
SELECT patient_id, gender, birth_date[:4]::INT AS birth_year, death_date[:4]::INT AS death_year, postal_code, country,
       patient_id IN (SELECT patient_id FROM person_answers WHERE opposition = 'N') AS answered_no
FROM persons LEFT JOIN homes USING (patient_id) WHERE NOT opposed"""

OPPOSITION_RATES = f"""
WITH {GOLD},
classed AS (
    SELECT gender AS sex, coalesce(birth_date[:3] || '0', 'unknown') AS decade, opposed AS has_opposed,
           patient_id IN (SELECT patient_id FROM person_answers WHERE opposition IS NOT NULL) AS has_answered
    FROM persons)
SELECT coalesce(sex, 'all') AS gender, coalesce(decade, 'all') AS birth_decade, count(*) AS persons,
       count(*) FILTER (has_answered) AS answered, count(*) FILTER (has_opposed) AS opposed,
       count(*) FILTER (has_opposed) / count(*) AS opposed_share
FROM classed GROUP BY CUBE (sex, decade) HAVING count(*) > 0"""

STAYS = f"""
WITH {GOLD},
periods AS MATERIALIZED (
    SELECT patient_id, line, postal_code, city, date_debut::DATE AS first_day,
           coalesce(date_fin, '9999-12-31')::DATE AS last_day, row_number() OVER () AS id
    FROM person_places WHERE date_debut <= coalesce(date_fin, '9999-12-31')),
gaps AS (
    SELECT *, first_day > 1 + max(last_day) OVER (PARTITION BY patient_id, line, postal_code, city
                                                  ORDER BY first_day, id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM periods),
stays AS (
    SELECT patient_id, line, postal_code, city, min(first_day) AS first_day, max(last_day) AS last_day,
           count(*) AS row_count
    FROM (SELECT *, count(*) FILTER (after_gap)
                    OVER (PARTITION BY patient_id, line, postal_code, city ORDER BY first_day, id) AS stay_no FROM gaps)
    GROUP BY patient_id, line, postal_code, city, stay_no)
SELECT s.patient_id, s.line, s.postal_code, s.city, s.first_day::VARCHAR AS first_day, s.last_day::VARCHAR AS last_day,
       s.row_count, count(*) > 1 AS overlaps_other
FROM stays s JOIN stays o ON o.patient_id = s.patient_id AND o.first_day <= s.last_day AND s.first_day <= o.last_day
GROUP BY ALL"""

RESIDENCES = f"""
WITH {GOLD},
years AS (SELECT year::INT AS study_year, year || '-01-01' AS new_year FROM range(2020, 2025) study (year))
SELECT patient_id, study_year, postal_code, city, country, date_debut AS since
FROM person_places JOIN masters USING (patient_id)
JOIN years ON date_debut <= new_year AND (date_fin IS NULL OR date_fin >= new_year)
WHERE date_deces IS NULL OR date_deces >= new_year
QUALIFY row_number() OVER (
    PARTITION BY patient_id, study_year ORDER BY date_debut DESC, postal_code, city, country) = 1"""
