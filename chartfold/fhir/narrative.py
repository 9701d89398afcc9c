"""XHTML validation for FHIR resource narratives."""

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartfold.fhir.definitions import XHTML_ATTRIBUTES, XHTML_ELEMENTS, XHTML_NAMESPACE

_PREFIX = f"{{{XHTML_NAMESPACE}}}"
_TAGS = frozenset(_PREFIX + name for name in XHTML_ELEMENTS)
_ATTRIBUTES = frozenset(
    [*XHTML_ATTRIBUTES, "{http://www.w3.org/XML/1998/namespace}lang"]
)


def find_narrative_violation(div: Column) -> Column:
    """Return the first rule a narrative violates, or null if there is none.

    ``xhtml``: not a single well-formed ``div`` in the XHTML namespace. ``txt-1``: markup beyond basic
    formatting. ``txt-2``: no visible content. Spark's XML functions raise on malformed markup or stop
    parsing early, so this is the only check that uses a pandas UDF. It runs once per distinct text in a batch.
    """

    def find_violation(text: str) -> str | None:
        # Reject DOCTYPE declarations to prevent unbounded entity expansion.
        if "<!DOCTYPE" in text:
            return "xhtml"
        try:
            root = ElementTree.fromstring(text)
        except (ElementTree.ParseError, ValueError):
            return "xhtml"
        if root.tag != _PREFIX + "div":
            return "xhtml"
        if any(
            node.tag not in _TAGS or not _ATTRIBUTES.issuperset(node.attrib)
            for node in root.iter()
        ):
            return "txt-1"
        if (
            not "".join(root.itertext()).strip()
            and root.find(f".//{_PREFIX}img[@src]") is None
        ):
            return "txt-2"
        return None

    @F.pandas_udf("string")
    def find_violations_udf(texts: pd.Series) -> pd.Series:
        violation_by_text = {
            text: find_violation(text) for text in texts.dropna().unique()
        }
        return pd.Series([violation_by_text.get(text) for text in texts], dtype=object)

    return find_violations_udf(div)
