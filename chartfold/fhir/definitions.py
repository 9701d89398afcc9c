"""FHIR R4 definitions of the Patient resource and its data types, as published by HL7."""

from typing import NamedTuple


class Element(NamedTuple):
    """A FHIR element definition. ``codes`` is its required value set and ``choice`` its ``[x]`` choice group."""

    type: str
    many: bool = False
    required: bool = False
    codes: str = ""
    choice: str | None = None


class Primitive(NamedTuple):
    """The JSON type and validation regex of a FHIR primitive type."""

    json_kind: str
    pattern: str


_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "-(0[1-9]|1[0-2])"
_DAY = "-(0[1-9]|[12][0-9]|3[01])"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
_ZONE = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_TEXT = r"(?=\s*+\S)[ -\x{10FFFF}\t\n\r]++"

PRIMITIVES = {
    "boolean": Primitive("boolean", "true|false"),
    "integer": Primitive("number", "-?[0-9]+"),
    "unsignedInt": Primitive("number", "[0-9]+"),
    "positiveInt": Primitive("number", "[1-9][0-9]*"),
    "decimal": Primitive("number", ".+"),
    "string": Primitive("text", _TEXT),
    "markdown": Primitive("text", _TEXT),
    "xhtml": Primitive("text", _TEXT),
    "code": Primitive("text", r"\S++(?:\s\S++)*+"),
    "id": Primitive("text", "[A-Za-z0-9.-]{1,64}"),
    "uri": Primitive("text", r"\S++"),
    "url": Primitive("text", r"\S++"),
    "canonical": Primitive("text", r"\S++"),
    "oid": Primitive("text", r"urn:oid:[0-2](?:\.(?:0|[1-9][0-9]*+))++"),
    "uuid": Primitive("text", "urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "base64Binary": Primitive("text", r"(?:\s*+[0-9a-zA-Z+/=]{4}\s*+)++"),
    "date": Primitive("text", f"{_YEAR}({_MONTH}({_DAY})?)?"),
    "dateTime": Primitive("text", f"{_YEAR}({_MONTH}({_DAY}(T{_TIME}{_ZONE})?)?)?"),
    "instant": Primitive("text", f"{_YEAR}{_MONTH}{_DAY}T{_TIME}{_ZONE}"),
    "time": Primitive("text", _TIME),
}
CALENDAR_TYPES = ("date", "dateTime", "instant")

_ELEMENT = {"id": Element("string"), "extension": Element("Extension", many=True)}
_BACKBONE = {**_ELEMENT, "modifierExtension": Element("Extension", many=True)}
_GENDER = Element("code", codes="male female other unknown")

_DATA_TYPES = {
    "Address": {
        "use": Element("code", codes="home work temp old billing"),
        "type": Element("code", codes="postal physical both"),
        "text": Element("string"),
        "line": Element("string", many=True),
        "city": Element("string"),
        "district": Element("string"),
        "state": Element("string"),
        "postalCode": Element("string"),
        "country": Element("string"),
        "period": Element("Period"),
    },
    "Attachment": {
        "contentType": Element("code"),
        "language": Element("code"),
        "data": Element("base64Binary"),
        "url": Element("url"),
        "size": Element("unsignedInt"),
        "hash": Element("base64Binary"),
        "title": Element("string"),
        "creation": Element("dateTime"),
    },
    "CodeableConcept": {
        "coding": Element("Coding", many=True),
        "text": Element("string"),
    },
    "Coding": {
        "system": Element("uri"),
        "version": Element("string"),
        "code": Element("code"),
        "display": Element("string"),
        "userSelected": Element("boolean"),
    },
    "ContactPoint": {
        "system": Element("code", codes="phone fax email pager url sms other"),
        "value": Element("string"),
        "use": Element("code", codes="home work temp old mobile"),
        "rank": Element("positiveInt"),
        "period": Element("Period"),
    },
    "HumanName": {
        "use": Element(
            "code", codes="usual official temp nickname anonymous old maiden"
        ),
        "text": Element("string"),
        "family": Element("string"),
        "given": Element("string", many=True),
        "prefix": Element("string", many=True),
        "suffix": Element("string", many=True),
        "period": Element("Period"),
    },
    "Identifier": {
        "use": Element("code", codes="usual official temp secondary old"),
        "type": Element("CodeableConcept"),
        "system": Element("uri"),
        "value": Element("string"),
        "period": Element("Period"),
        "assigner": Element("Reference"),
    },
    "Meta": {
        "versionId": Element("id"),
        "lastUpdated": Element("instant"),
        "source": Element("uri"),
        "profile": Element("canonical", many=True),
        "security": Element("Coding", many=True),
        "tag": Element("Coding", many=True),
    },
    "Period": {"start": Element("dateTime"), "end": Element("dateTime")},
    "Reference": {
        "reference": Element("string"),
        "type": Element("uri"),
        "identifier": Element("Identifier"),
        "display": Element("string"),
    },
}

# Types that appear in a Patient only as extension values. They must be objects; their contents are not validated.
_OTHER_EXTENSION_TYPES = """
    Age Annotation Count Distance Duration Money Quantity Range Ratio SampledData Signature Timing
    ContactDetail Contributor DataRequirement Expression ParameterDefinition RelatedArtifact
    TriggerDefinition UsageContext Dosage
""".split()

_EXTENSION_VALUES = {
    f"value{name[0].upper()}{name[1:]}": Element(name, choice="value")
    for name in (*PRIMITIVES, *_DATA_TYPES, *_OTHER_EXTENSION_TYPES)
    if name != "xhtml"
}

TYPES = {
    "Patient": {
        **_BACKBONE,
        "resourceType": Element("code", required=True, codes="Patient"),
        "id": Element("id"),
        "meta": Element("Meta"),
        "implicitRules": Element("uri"),
        "language": Element("code"),
        "text": Element("Narrative"),
        "contained": Element("Resource", many=True),
        "identifier": Element("Identifier", many=True),
        "active": Element("boolean"),
        "name": Element("HumanName", many=True),
        "telecom": Element("ContactPoint", many=True),
        "gender": _GENDER,
        "birthDate": Element("date"),
        "deceasedBoolean": Element("boolean", choice="deceased"),
        "deceasedDateTime": Element("dateTime", choice="deceased"),
        "address": Element("Address", many=True),
        "maritalStatus": Element("CodeableConcept"),
        "multipleBirthBoolean": Element("boolean", choice="multipleBirth"),
        "multipleBirthInteger": Element("integer", choice="multipleBirth"),
        "photo": Element("Attachment", many=True),
        "contact": Element("Patient.contact", many=True),
        "communication": Element("Patient.communication", many=True),
        "generalPractitioner": Element("Reference", many=True),
        "managingOrganization": Element("Reference"),
        "link": Element("Patient.link", many=True),
    },
    "Patient.contact": {
        **_BACKBONE,
        "relationship": Element("CodeableConcept", many=True),
        "name": Element("HumanName"),
        "telecom": Element("ContactPoint", many=True),
        "address": Element("Address"),
        "gender": _GENDER,
        "organization": Element("Reference"),
        "period": Element("Period"),
    },
    "Patient.communication": {
        **_BACKBONE,
        "language": Element("CodeableConcept", required=True),
        "preferred": Element("boolean"),
    },
    "Patient.link": {
        **_BACKBONE,
        "other": Element("Reference", required=True),
        "type": Element(
            "code", required=True, codes="replaced-by replaces refer seealso"
        ),
    },
    "Narrative": {
        **_ELEMENT,
        "status": Element(
            "code", required=True, codes="generated extensions additional empty"
        ),
        "div": Element("xhtml", required=True),
    },
    "Extension": {
        **_ELEMENT,
        "url": Element("uri", required=True),
        **_EXTENSION_VALUES,
    },
    "Element": _ELEMENT,
    **{name: {**_ELEMENT, **members} for name, members in _DATA_TYPES.items()},
}

XHTML_NAMESPACE = "http://www.w3.org/1999/xhtml"
# HTML 4 formatting elements and attributes allowed in a narrative.
XHTML_ELEMENTS = """
    a abbr acronym b big blockquote br caption cite code col colgroup dd dfn div dl dt em h1 h2 h3 h4 h5 h6
    hr i img li ol p pre q samp small span strong sub sup table tbody td tfoot th thead tr tt ul var
""".split()
XHTML_ATTRIBUTES = """
    abbr accesskey align alt axis bgcolor border cellhalign cellpadding cellspacing cellvalign char charoff
    charset cite class colspan compact coords dir frame headers height href hreflang hspace id lang longdesc
    name nowrap rel rev rowspan rules scope shape span src start style summary tabindex title type valign
    value vspace width
""".split()
