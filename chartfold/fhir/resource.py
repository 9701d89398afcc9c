"""Convert Gold person records to and from FHIR R4 Patient resources."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constant values used in published documents.
IPP_SYSTEM = "http://fhir.healthdata.fr/sid/ipp"
OPPOSITION_URL = "http://fhir.healthdata.fr/StructureDefinition/opposition"
NARRATIVE = '<div xmlns="http://www.w3.org/1999/xhtml">Patient details</div>'

DOCUMENT_SCHEMA = "patient_id bigint, json string"
# Schema of a Patient resource written with the default style.
PATIENT_SCHEMA = """
    resourceType string,
    id string,
    text struct<status: string, div: string>,
    identifier array<struct<use: string, system: string, value: string>>,
    active boolean,
    name array<struct<use: string, family: string, given: array<string>>>,
    gender string,
    birthDate string,
    deceasedDateTime string,
    address array<struct<line: string, postalCode: string, city: string, country: string, use: string>>,
    extension array<struct<url: string, valueBoolean: boolean>>
"""


@dataclass(frozen=True)
class DocumentStyle:
    """Site-specific options for Patient documents.

    ``line_as_list`` wraps each address line in a single-element array, as FHIR requires an array.
    The default is a plain string, for compatibility with existing consumers.
    """

    ipp_system: str = IPP_SYSTEM
    opposition_url: str = OPPOSITION_URL
    narrative: str = NARRATIVE
    identifier_system_prefix: str = "urn:example:"
    line_as_list: bool = False


DEFAULT_STYLE = DocumentStyle()


def json_object(**members: Column | str | bool) -> Column:
    """Build a struct with fields in argument order, converting plain Python values to literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in members.items()])


def _build_identifiers(
    persons_df: DataFrame, resource_id: Column, style: DocumentStyle
) -> Column:
    primary_ids = F.array(
        json_object(use="usual", system=style.ipp_system, value=resource_id)
    )
    if "identifiers" not in persons_df.columns:
        return primary_ids
    prefix = F.lit(style.identifier_system_prefix)
    secondary_ids = F.transform(
        "identifiers",
        lambda item: json_object(
            use="secondary",
            system=F.concat(prefix, F.lower(item.id_type)),
            value=item.id_value,
        ),
    )
    return F.coalesce(F.concat(primary_ids, secondary_ids), primary_ids)


def _build_telecom(persons_df: DataFrame) -> dict[str, Column]:
    if "telecoms" not in persons_df.columns:
        return {}
    telecom = F.transform(
        "telecoms",
        lambda item: json_object(system=item.contact_system, value=item.contact_value),
    )
    return {"telecom": telecom}


def _build_addresses(style: DocumentStyle) -> Column:
    if not style.line_as_list:
        return F.col("address")
    return F.transform(
        "address",
        lambda address: address.withField(
            "line", F.when(address.line.isNotNull(), F.array(address.line))
        ),
    )


def build_patient_resources(
    persons_df: DataFrame, style: DocumentStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return ``patient_id`` and a nested ``resource`` struct for each consolidated person.

    Phone numbers, email addresses and secondary identifiers are included when present in the input.
    """
    resource_id = F.col("patient_id").cast("string")
    resource = json_object(
        resourceType="Patient",
        id=resource_id,
        text=json_object(status="generated", div=style.narrative),
        identifier=_build_identifiers(persons_df, resource_id, style),
        active=F.col("active"),
        name=F.array(
            json_object(use="official", family=F.col("family"), given=F.col("given"))
        ),
        **_build_telecom(persons_df),
        gender=F.col("gender"),
        birthDate=F.col("birth_date"),
        deceasedDateTime=F.col("death_date"),
        address=_build_addresses(style),
        extension=F.when(
            F.col("opposed"),
            F.array(json_object(url=style.opposition_url, valueBoolean=True)),
        ),
    )
    return persons_df.select("patient_id", resource.alias("resource"))


def build_patient_documents(
    persons_df: DataFrame, style: DocumentStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return ``patient_id`` and the resource serialized as compact, single-line ``json``, omitting null fields."""
    resource_json = F.to_json("resource", {"ignoreNullFields": "true"})
    return build_patient_resources(persons_df, style).select(
        "patient_id", resource_json.alias("json")
    )


def build_redirect_documents(
    retired_df: DataFrame, style: DocumentStyle = DEFAULT_STYLE
) -> DataFrame:
    """Add ``json`` for each retired IPP: an inactive Patient with no personal data that links to its successor.

    If conflicting merges resolve to multiple persons, the link type is ``seealso`` instead of ``replaced-by``.
    """
    ipp = F.col("ipp").cast("string")
    link = json_object(
        other=json_object(reference=F.format_string("Patient/%d", "replaced_by")),
        type=F.when(F.col("ambiguous"), "seealso").otherwise("replaced-by"),
    )
    resource = json_object(
        resourceType="Patient",
        id=ipp,
        text=json_object(status="generated", div=style.narrative),
        identifier=F.array(json_object(use="old", system=style.ipp_system, value=ipp)),
        active=False,
        link=F.array(link),
    )
    return retired_df.withColumn("json", F.to_json(resource))


def with_patient_id(lines_df: DataFrame) -> DataFrame:
    """Extract ``patient_id`` from stored ``json`` lines produced by ``build_patient_documents``.

    The id is always the second field, so the rest of the line does not need to be parsed.
    """
    prefix = F.substring_index("json", ",", 2)
    return lines_df.select(
        F.regexp_extract(prefix, '"id":"(.+)"', 1).cast("bigint").alias("patient_id"),
        "json",
    )


def persons_from_resources(
    resources_df: DataFrame, style: DocumentStyle = DEFAULT_STYLE
) -> DataFrame:
    """Convert resources read with ``PATIENT_SCHEMA`` to typed person records."""
    return resources_df.select(
        "id",
        "active",
        F.get("name", 0).family.alias("family"),
        F.get("name", 0).given.alias("given"),
        "gender",
        F.col("birthDate").alias("birth_date"),
        F.col("deceasedDateTime").alias("death_date"),
        "address",
        F.array_contains("extension.url", style.opposition_url)
        .eqNullSafe(True)
        .alias("opposed"),
    )
