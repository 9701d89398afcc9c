"""Built-in code lists and expressions for mapping values with any code list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartfold.functions.text import lookup_key

CodeList = Mapping[str, Sequence[str]]

# Each code maps to its accepted source values.
SEX_CODES = {"H": ("m", "h", "homme", "male", "1"), "F": ("f", "femme", "female", "2")}
OPPOSITION_CODES = {
    "O": ("o", "oui", "true", "1", "opposé"),
    "N": ("n", "non", "false", "0"),
}
STATUS_CODES = {"DEPRECIE": ("deprecie", "déprécié")}
# Statuses matched by substring.
STATUS_FRAGMENTS = {"ACTIF": "actif"}

# Each FHIR code maps to its cleaned source values.
GENDER_CODES = {"male": ("H",), "female": ("F",)}
ADDRESS_USE_CODES = {"home": ("actuelle", "domicile"), "old": ("ancienne",)}
DEFAULT_GENDER = "unknown"
DEFAULT_ADDRESS_USE = "home"
# Address types that sort before all others, in priority order.
PREFERRED_ADDRESS_TYPES = ("actuelle", "domicile")


def map_codes(
    text: Column,
    codes: CodeList,
    *,
    fragments: Mapping[str, str] | None = None,
    default: str | None = None,
    exact: bool = False,
) -> Column:
    """Map text to its code, falling back to the first substring match in ``fragments``, then to ``default``.

    Case and surrounding spaces are ignored unless ``exact`` is set.
    """
    key = text if exact else lookup_key(text)
    cases = [(key.isin(*source_values), code) for code, source_values in codes.items()]
    cases += [
        (key.contains(fragment), code) for code, fragment in (fragments or {}).items()
    ]
    return F.coalesce(
        *[F.when(condition, code) for condition, code in cases],
        F.lit(default).cast("string"),
    )


def rank_codes(text: Column, preferred: Sequence[str]) -> Column:
    """Return the 1-based position of the text in ``preferred``. Unlisted values tie for the next rank."""
    ranks = [
        F.when(text == value, rank) for rank, value in enumerate(preferred, start=1)
    ]
    return F.coalesce(*ranks, F.lit(len(preferred) + 1))


def sex_code(text: Column) -> Column:
    """Map a free-text sex value to ``H``, ``F`` or null."""
    return map_codes(text, SEX_CODES)


def opposition_code(text: Column) -> Column:
    """Map a free-text answer to ``O`` (opted out of research), ``N`` (not opted out) or null."""
    return map_codes(text, OPPOSITION_CODES)


def status_code(text: Column) -> Column:
    """Map a patient number's free-text status to ``DEPRECIE``, ``ACTIF`` or null."""
    return map_codes(text, STATUS_CODES, fragments=STATUS_FRAGMENTS)


def fhir_gender(sex: Column) -> Column:
    """Map a cleaned sex code to a FHIR administrative gender."""
    return map_codes(sex, GENDER_CODES, default=DEFAULT_GENDER, exact=True)


def address_use(address_type: Column) -> Column:
    """Map an address type to a FHIR address use by exact match."""
    return map_codes(
        address_type, ADDRESS_USE_CODES, default=DEFAULT_ADDRESS_USE, exact=True
    )
