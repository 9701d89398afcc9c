"""DuckDB SQL for the cleaning rules and the plans in ``silver``.

``SILVER`` defines the CTEs ``records``, ``places``, ``crosswalk`` and ``answers``, which the
SQL for the other plans builds on.
"""


def number(text: str) -> str:
    """Return SQL that parses a patient number."""
    return rf"try_cast(regexp_extract({text}, '^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$', 1) AS BIGINT)"


def date_format_sql(text: str) -> str:
    """Return SQL that detects the format of a date string."""
    return f"""CASE regexp_replace({text}, '[0-9]', '9', 'g')
        WHEN '9999-99-99' THEN 'yyyy-MM-dd' WHEN '99/99/9999' THEN 'dd/MM/yyyy'
        WHEN '99-99-9999' THEN 'dd-MM-yyyy' WHEN '9999/99/99' THEN 'yyyy/MM/dd' END"""


def day(text: str) -> str:
    """Return SQL that normalizes a date string to ISO format."""
    return f"""CASE WHEN {date_format_sql(text)} IS NOT NULL AND NOT contains({text}, '0000')
        THEN try_strptime(replace({text}, '/', '-'), ['%d-%m-%Y', '%Y-%m-%d'])::DATE::VARCHAR END"""


def upper(text: str) -> str:
    """Return SQL that uppercases text. DuckDB maps characters one-to-one, so the sharp s is expanded first."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def canonical_text_sql(text: str) -> str:
    """Return SQL that collapses whitespace, then trims and uppercases the text."""
    return upper(rf"trim(regexp_replace({text}, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')")


def fold(text: str) -> str:
    """Return SQL that uppercases text, strips French accents and keeps only ASCII letters and digits."""
    unaccented = f"translate({upper(text)}, 'ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜŸ', 'AAACEEEEIIOOUUUY')"
    return f"coalesce(regexp_replace(replace({unaccented}, 'Œ', 'OE'), '[^A-Z0-9]', '', 'g'), '')"


def sex(text: str) -> str:
    """Return SQL that maps a raw value to a sex code."""
    return f"""CASE WHEN lower(trim({text}, ' ')) IN ('m', 'h', 'homme', 'male', '1') THEN 'H'
                    WHEN lower(trim({text}, ' ')) IN ('f', 'femme', 'female', '2') THEN 'F' END"""


def opposition(text: str) -> str:
    """Return SQL that maps a raw value to an opposition code."""
    return f"""CASE WHEN lower(trim({text}, ' ')) IN ('o', 'oui', 'true', '1', 'opposé') THEN 'O'
                    WHEN lower(trim({text}, ' ')) IN ('n', 'non', 'false', '0') THEN 'N' END"""


def status(text: str) -> str:
    """Return SQL that maps a raw value to a status code."""
    return f"""CASE WHEN lower(trim({text}, ' ')) IN ('deprecie', 'déprécié') THEN 'DEPRECIE'
                    WHEN contains(lower({text}), 'actif') THEN 'ACTIF' END"""


def clean_records_sql(table: str) -> str:
    """Return SQL that cleans a table's patient columns and passes the other columns through."""
    return f"""
        SELECT * REPLACE (list_filter(prenoms, lambda name, place: list_position(prenoms, name) = place) AS prenoms)
        FROM (SELECT * REPLACE (
                {number("ipp")} AS ipp,
                {canonical_text_sql("nom_naissance")} AS nom_naissance,
                {canonical_text_sql("nom_usuel")} AS nom_usuel,
                [array_to_string([{upper("piece[1]")} || piece[2:]
                                  FOR piece IN split(lower(trim(item, ' ')), '-')], '-')
                 FOR item IN split(translate(prenoms, '[]"', ''), ',') IF trim(item, ' ') != ''] AS prenoms,
                {day("date_naissance")} AS date_naissance,
                {sex("sexe")} AS sexe,
                {day("date_deces")} AS date_deces,
                {day("date_fin_validite")} AS date_fin_validite)
              FROM {table})"""


SILVER = f"""
records AS ({clean_records_sql("patients")}),
places AS (
    SELECT * REPLACE ({number("ipp")} AS ipp, {canonical_text_sql("ville")} AS ville, {upper("trim(pays, ' ')")} AS pays,
                      {day("date_debut")} AS date_debut, {day("date_fin")} AS date_fin)
    FROM adresses),
crosswalk AS (
    SELECT * REPLACE ({number("ipp")} AS ipp, {status("statut")} AS statut, {number("ipp_principal")} AS ipp_principal,
                      {day("date_modification")} AS date_modification),
           {status("statut")} IS NOT DISTINCT FROM 'DEPRECIE' AS is_deprecated
    FROM identifiants_ipp),
answers AS (
    SELECT * REPLACE ({number("ipp")} AS ipp, {opposition("opposition")} AS opposition,
                      {day("date_recueil")} AS date_recueil)
    FROM opposition_recherche)"""

CLEAN_PATIENTS = f"WITH {SILVER} SELECT * FROM records"
CLEAN_ADDRESSES = f"WITH {SILVER} SELECT * FROM places"
CLEAN_CROSSWALK = f"WITH {SILVER} SELECT * FROM crosswalk"
CLEAN_ANSWERS = f"WITH {SILVER} SELECT * FROM answers"

RELATIONS = {
    "patients": "records",
    "adresses": "places",
    "identifiants_ipp": "crosswalk",
    "opposition_recherche": "answers",
}

ROW_COUNT_PROFILE = f"WITH {SILVER} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, count(*) AS row_count,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS distinct_rows,
               count(DISTINCT ipp) AS distinct_numbers, count(*) - count(ipp) AS null_numbers
        FROM {relation}""" for table, relation in RELATIONS.items()
)

_MAPPING_LOOKUP = """FROM code_mappings m
    WHERE m.field_name = v.field_name AND lower(trim(m.raw_value, ' ')) = lower(trim(v.raw_value, ' '))"""

MAPPED_CODES = f"""
SELECT field_name, {number("ipp")} AS ipp, raw_value,
       coalesce((SELECT max(m.mapped_code) {_MAPPING_LOOKUP}), if(field_name = 'type_adresse', 'home', NULL)) AS mapped_code
FROM (SELECT 'sexe' AS field_name, ipp, sexe AS raw_value FROM patients
      UNION ALL SELECT 'opposition', ipp, opposition FROM opposition_recherche
      UNION ALL SELECT 'type_adresse', ipp, type_adresse FROM adresses) v"""

MAPPING_IMPACT = f"""
SELECT field_name, raw_value, row_count,
       CASE field_name WHEN 'sexe' THEN {sex("raw_value")} WHEN 'opposition' THEN {opposition("raw_value")}
                       ELSE if(raw_value = 'ancienne', 'old', 'home') END AS builtin_code,
       table_code, EXISTS (SELECT 1 {_MAPPING_LOOKUP}) AS in_table, builtin_code IS DISTINCT FROM table_code AS changed
FROM (SELECT field_name, raw_value, mapped_code AS table_code, count(*) AS row_count
      FROM ({MAPPED_CODES}) WHERE raw_value IS NOT NULL GROUP BY ALL) v"""
