"""DuckDB SQL for the plans in ``gold``.

``GOLD`` extends the Silver CTEs with the consolidation CTEs, including ``persons`` and ``documents``.
"""

from chartfold.plans.silver_sql import SILVER, canonical_text_sql, fold, number, upper

IPP_SYSTEM = "'http://fhir.healthdata.fr/sid/ipp'"
NARRATIVE = """{'status': 'generated', 'div': '<div xmlns="http://www.w3.org/1999/xhtml">Patient details</div>'}"""


def attach_persons_sql(relation: str) -> str:
    """Return SQL that adds ``patient_id`` to a relation, repeating each row for every person it is linked to."""
    return f"""(SELECT r.*, coalesce(l.person, r.ipp) AS patient_id, l.deprecated
                FROM {relation} r LEFT JOIN links l ON l.ipp = r.ipp WHERE r.ipp IS NOT NULL)"""


def _json_object(**members: str) -> str:
    """Return SQL that builds a JSON object from JSON-encoded members, omitting nulls."""
    member_exprs = ", ".join(
        f"""'"{name}":' || {value}""" for name, value in members.items()
    )
    return f"'{{' || concat_ws(',', {member_exprs}) || '}}'"


def _to_json(value: str) -> str:
    return f"to_json({value})::VARCHAR"


def document_sql(
    identifiers: str = "[]", telecom: str = "NULL", line: str = "a.line"
) -> str:
    """Return SQL that serializes a row of ``persons`` as a Patient document."""
    address = _json_object(
        line=_to_json(line),
        **{
            name: _to_json(f'a."{name}"')
            for name in ("postalCode", "city", "country", "use")
        },
    )
    primary_identifier = (
        f"{{'use': 'usual', 'system': {IPP_SYSTEM}, 'value': patient_id::VARCHAR}}"
    )
    opposition_extension = "{'url': 'http://fhir.healthdata.fr/StructureDefinition/opposition', 'valueBoolean': true}"
    return _json_object(
        resourceType=_to_json("'Patient'"),
        id=_to_json("patient_id::VARCHAR"),
        text=_to_json(NARRATIVE),
        identifier=_to_json(f"list_concat([{primary_identifier}], {identifiers})"),
        active=_to_json("active"),
        name=_to_json("[{'use': 'official', 'family': family, 'given': given}]"),
        telecom=_to_json(telecom),
        gender=_to_json("gender"),
        birthDate=_to_json("birth_date"),
        deceasedDateTime=_to_json("death_date"),
        address=f"'[' || array_to_string([{address} FOR a IN address], ',') || ']'",
        extension=_to_json(f"if(opposed, [{opposition_extension}], NULL)"),
    )


LINKS = """links AS (
    SELECT ipp, coalesce(ipp_principal, ipp) AS person, bool_and(is_deprecated) AS deprecated
    FROM crosswalk GROUP BY ALL)"""

_ADDRESS_USE = "if(type_adresse = 'ancienne', 'old', 'home')"

CONSOLIDATION = f"""
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id
        ORDER BY deprecated NULLS FIRST, valid_until DESC, nom_naissance, date_naissance, sexe, date_deces, ipp,
                 array_to_string(prenoms, ',')) AS place
    FROM (SELECT * REPLACE (if(len(prenoms) > 0, prenoms, ['UNKNOWN']) AS prenoms),
                 coalesce(date_fin_validite, '9999-12-31') AS valid_until
          FROM {attach_persons_sql("records")})),
masters AS (
    SELECT patient_id, ipp AS source_ipp, nom_naissance, prenoms, date_naissance, sexe, date_deces
    FROM ranked WHERE place = 1 AND nom_naissance IS NOT NULL),
person_places AS (
    SELECT *, {canonical_text_sql("ligne_adresse")} AS line, code_postal AS postal_code, ville AS city, pays AS country,
           {_ADDRESS_USE} AS address_use
    FROM {attach_persons_sql("places")}),
entries AS (
    SELECT patient_id, row_number() OVER (
               PARTITION BY patient_id
               ORDER BY min(CASE type_adresse WHEN 'actuelle' THEN 1 WHEN 'domicile' THEN 2 ELSE 3 END),
                        line NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST, country NULLS FIRST, address_use
           )::INT AS entry_no, line, postal_code, city, country, address_use
    FROM person_places GROUP BY patient_id, line, postal_code, city, country, address_use),
address_lists AS (
    SELECT patient_id,
           list({{'line': line, 'postalCode': postal_code, 'city': city, 'country': country, 'use': address_use}}
                ORDER BY entry_no) AS address
    FROM entries GROUP BY patient_id),
person_answers AS {attach_persons_sql("answers")},
flags AS (SELECT patient_id, bool_or(opposition IS NOT DISTINCT FROM 'O') AS opposed FROM person_answers GROUP BY ALL),
persons AS (
    SELECT patient_id, nom_naissance AS family, prenoms AS given,
           CASE sexe WHEN 'H' THEN 'male' WHEN 'F' THEN 'female' ELSE 'unknown' END AS gender,
           date_naissance AS birth_date, date_deces AS death_date, date_deces IS NULL AS active, address,
           coalesce(flags.opposed, false) AS opposed
    FROM masters LEFT JOIN address_lists USING (patient_id) LEFT JOIN flags USING (patient_id)),
documents AS (SELECT patient_id, {document_sql()} AS json FROM persons)"""

_CONTACTS = rf"""
contacts AS (
    SELECT {number("ipp")} AS ipp, lower(trim(channel, ' ')) AS contact_system,
           if(contact_system = 'phone', regexp_replace(regexp_replace(contact, '[ .()-]', '', 'g'), '^00', '+'),
              lower(trim(contact, ' '))) AS contact_value
    FROM telecoms
    WHERE contact_system = 'phone' AND regexp_full_match(contact_value, '\+?[0-9]{{8,15}}')
       OR contact_system = 'email' AND regexp_full_match(contact_value, '[^@ \t\n\v\f\r]+@[^@ \t\n\v\f\r]+')),
person_contacts AS (SELECT DISTINCT patient_id, contact_system, contact_value FROM {attach_persons_sql("contacts")}),
ids AS (
    SELECT *, id_type IN ('NIR', 'INS') AS is_national, regexp_full_match(id_value, '[0-9]{{15}}') AS well_formed,
           well_formed AND try_cast(id_value[14:] AS BIGINT) = 97 - try_cast(id_value[:13] AS BIGINT) % 97 AS is_valid
    FROM (SELECT {number("ipp")} AS ipp, {canonical_text_sql("id_type")} AS id_type,
                 {upper("regexp_replace(id_value, '[ .-]', '', 'g')")} AS id_value
          FROM external_ids)
    WHERE id_type != '' AND id_value != ''),
person_ids AS (
    SELECT DISTINCT patient_id, id_type, id_value FROM {attach_persons_sql("ids")} WHERE is_valid OR NOT is_national)"""

GOLD = f"{SILVER}, {LINKS}, {CONSOLIDATION}, {_CONTACTS}"

DOCUMENTS = f"WITH {GOLD} SELECT * FROM documents"
PERSONS = f"WITH {GOLD} SELECT * FROM persons"
MASTER_RECORDS = f"WITH {GOLD} SELECT * FROM masters"
ADDRESS_ENTRIES = f"WITH {GOLD} SELECT * FROM entries"
OPPOSITION_FLAGS = f"WITH {GOLD} SELECT * FROM flags"
TELECOMS = f"WITH {GOLD} SELECT * FROM person_contacts"
IDENTIFIERS = f"WITH {GOLD} SELECT * FROM person_ids"

RESOLVED_NUMBERS = f"""
WITH {GOLD},
numbers AS (
    SELECT ipp FROM records UNION SELECT ipp FROM places UNION SELECT ipp FROM crosswalk UNION SELECT ipp FROM answers)
SELECT ipp, patient_id, deprecated AS is_deprecated FROM {attach_persons_sql("numbers")}"""

LINEAGE = f"""
WITH {GOLD},
numbers AS (SELECT patient_id, ipp, count(*) AS record_count, min(place) AS place FROM ranked GROUP BY patient_id, ipp)
SELECT n.patient_id, n.ipp, record_count,
       CASE WHEN own.ipp = kept.ipp THEN 'kept' WHEN own.deprecated IS DISTINCT FROM kept.deprecated THEN 'status'
            WHEN own.valid_until != kept.valid_until THEN 'validity' ELSE 'tie' END AS outcome
FROM numbers n
JOIN ranked own ON own.patient_id = n.patient_id AND own.place = n.place
JOIN ranked kept ON kept.patient_id = n.patient_id AND kept.place = 1"""

ROWS_PER_PERSON = f"""
WITH {GOLD}
SELECT patient_id, count(*) FILTER (kind = 1) AS record_rows, count(*) FILTER (kind = 2) AS address_rows,
       count(*) FILTER (kind = 3) AS answer_rows
FROM (SELECT patient_id, 1 AS kind FROM ranked UNION ALL SELECT patient_id, 2 FROM person_places
      UNION ALL SELECT patient_id, 3 FROM person_answers)
GROUP BY patient_id"""

NEAR_DUPLICATE_ADDRESSES = f"""
WITH {GOLD},
streets AS (
    SELECT patient_id, entry_no, {fold("city")} AS city_key,
           [{fold("word")} FOR word IN split(replace(line, chr(160), ' '), ' ')] AS words,
           array_to_string([CASE word WHEN 'R' THEN 'RUE' WHEN 'AV' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD'
                                      WHEN 'ALL' THEN 'ALLEE' WHEN 'IMP' THEN 'IMPASSE' WHEN 'PL' THEN 'PLACE'
                                      WHEN 'CH' THEN 'CHEMIN' ELSE word END
                            FOR word IN words IF word != ''], ' ') AS street_key
    FROM entries)
SELECT patient_id, entry_no, min(entry_no) OVER (PARTITION BY patient_id, street_key, city_key) AS same_as, street_key
FROM streets WHERE street_key != '' QUALIFY same_as < entry_no"""


def _mapped_code_sql(field: str, default_code: str) -> str:
    """Return SQL that looks up a field's code in the mapping table, falling back to ``default_code``."""
    lookup_sql = f"""FROM code_mappings
        WHERE field_name = '{field}' AND lower(trim(raw_value, ' ')) = lower(trim(written, ' '))"""
    return f"coalesce((SELECT max(mapped_code) {lookup_sql}), {default_code})"


_MAPPED_USE = _mapped_code_sql("type_adresse", _ADDRESS_USE)

MAPPED_DOCUMENTS = f"""
WITH patients AS (SELECT *, sexe AS written FROM main.patients),
adresses AS (SELECT *, type_adresse AS written FROM main.adresses),
opposition_recherche AS (SELECT *, opposition AS written FROM main.opposition_recherche),
{SILVER}, {LINKS},
mapped_records AS (SELECT * REPLACE ({_mapped_code_sql("sexe", "sexe")} AS sexe) FROM records),
mapped_answers AS (SELECT * REPLACE ({_mapped_code_sql("opposition", "opposition")} AS opposition) FROM answers)
FROM (WITH records AS (FROM mapped_records), answers AS (FROM mapped_answers),
      {CONSOLIDATION.replace(_ADDRESS_USE, _MAPPED_USE)}
      SELECT * FROM documents)"""
