"""Deduplicate and order each person's addresses, current ones first.

An *entry* is an address with its FHIR use. Identical entries are deduplicated regardless of dates and
keep the best rank of their address types. Rank ties are ordered by the entry fields, nulls first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.codes import PREFERRED_ADDRESS_TYPES, address_use, rank_codes
from chartfold.functions.text import canonical_text, fold, street_key
from chartfold.operators.crosswalk import (
    attach_person,
    attach_person_to_rows,
    transform_by_person,
)
from chartfold.operators.ordering import sequence_across_tasks, sequence_in_task
from chartfold.operators.skew import with_group_aggregates
from chartfold.sources.scratch import materialize

# Maps each entry column to its field name in a FHIR address.
ENTRY_FIELDS = {
    "line": "line",
    "postal_code": "postalCode",
    "city": "city",
    "country": "country",
    "address_use": "use",
}
# Silver addresses have this column when their FHIR use comes from a mapping table.
MAPPED_USE = "mapped_use"


def with_entry_columns(addresses: DataFrame) -> DataFrame:
    """Add the ``ENTRY_FIELDS`` columns and ``rank`` to Silver address rows."""
    address_type = F.col("type_adresse")
    return addresses.withColumns(
        {
            "line": canonical_text(F.col("ligne_adresse")),
            "postal_code": F.col("code_postal"),
            "city": F.col("ville"),
            "country": F.col("pays"),
            "address_use": (
                F.col(MAPPED_USE)
                if MAPPED_USE in addresses.columns
                else address_use(address_type)
            ),
            "rank": rank_codes(address_type, PREFERRED_ADDRESS_TYPES),
        }
    )


def _select_entry_rows(addresses: DataFrame) -> DataFrame:
    return with_entry_columns(addresses).select("ipp", "rank", *ENTRY_FIELDS)


def _deduplicate_entries(person_entries: DataFrame) -> DataFrame:
    return person_entries.groupBy("patient_id", *ENTRY_FIELDS).agg(
        F.min("rank").alias("rank")
    )


def get_distinct_entries(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per person and entry, with its best ``rank``."""
    return _deduplicate_entries(
        attach_person_to_rows(_select_entry_rows(addresses), links)
    )


def get_numbered_entries(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per person and entry, with its position in the address list as ``entry_no``."""
    partition_cols = ["patient_id"]
    order_cols = ["rank", *ENTRY_FIELDS]
    numbered = transform_by_person(
        _select_entry_rows(addresses),
        links,
        usual=lambda df: sequence_in_task(
            _deduplicate_entries(df), partition_cols, order_cols
        ),
        hot=lambda df: sequence_across_tasks(
            _deduplicate_entries(df), partition_cols, order_cols
        ),
    )
    return numbered.select(
        "patient_id", F.col("position").cast("int").alias("entry_no"), *ENTRY_FIELDS
    )


def sortable_entry() -> Column:
    """Return the entry as a struct that sorts in address list order."""
    return F.struct("rank", *ENTRY_FIELDS)


def get_first_entries(addresses: DataFrame, links: DataFrame, use: str) -> DataFrame:
    """Return each person's first entry with the given ``use``, without building the full list."""
    entries = with_entry_columns(addresses).filter(F.col("address_use") == use)
    first_per_ipp = entries.groupBy("ipp").agg(F.min(sortable_entry()).alias("entry"))
    first_per_person = (
        attach_person(first_per_ipp, links)
        .groupBy("patient_id")
        .agg(F.min("entry").alias("entry"))
    )
    return first_per_person.select(
        "patient_id", *[f"entry.{name}" for name in ENTRY_FIELDS]
    )


def get_ranked_addresses(addresses: DataFrame, key: str = "ipp") -> DataFrame:
    """Project each Silver address row to its ``key``, an ``entry`` struct with FHIR field names and its ``rank``.

    Dates are dropped so that a catch-all patient number with many repeats of a few addresses
    reduces to those addresses as soon as its rows are collected into a set.
    """
    entry = F.struct(
        *[
            F.col(column).alias(fhir_field)
            for column, fhir_field in ENTRY_FIELDS.items()
        ]
    )
    return with_entry_columns(addresses).select(key, entry.alias("entry"), "rank")


def attached_sightings(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows of ``get_ranked_addresses`` keyed by ``patient_id`` instead of ``ipp``."""
    return attach_person_to_rows(get_ranked_addresses(addresses), links).select(
        "patient_id", "entry", "rank"
    )


def deduplicate_ranked_addresses(sorted_addresses: Column) -> Column:
    """Deduplicate a sorted array of ranked addresses, keeping the best rank of each entry."""
    # Duplicates are adjacent after sorting. array_distinct would compare every pair of structs.
    return F.filter(
        sorted_addresses,
        lambda item, index: ~item.entry.eqNullSafe(
            F.get(sorted_addresses, index - 1).entry
        ),
    )


def to_address_list(ranked_addresses: Column) -> Column:
    """Convert deduplicated ranked addresses to an ordered array of FHIR addresses."""
    return F.sort_array(
        F.transform(ranked_addresses, lambda item: F.struct(item.rank, item.entry))
    ).entry


def build_address_lists(ranked_addresses: DataFrame) -> DataFrame:
    """Build each person's ``address`` list from rows of ``patient_id``, ``entry`` and ``rank``."""
    grouped = ranked_addresses.groupBy("patient_id").agg(
        F.sort_array(F.collect_set(F.struct("entry", "rank"))).alias("sorted")
    )
    return grouped.select(
        "patient_id",
        to_address_list(deduplicate_ranked_addresses(F.col("sorted"))).alias("address"),
    )


def find_near_duplicates(entries: DataFrame) -> DataFrame:
    """Find numbered entries whose normalized street and city match an earlier entry of the same person."""
    match_keys = {
        "street_key": street_key(F.col("line")),
        "city_key": fold(F.col("city")),
    }
    keyed = materialize(
        entries.withColumns(match_keys).select("patient_id", "entry_no", *match_keys),
        "street-keys",
    )
    matched = with_group_aggregates(
        keyed.filter("street_key != ''"),
        ["patient_id", *match_keys],
        {"same_as": F.min("entry_no")},
    )
    return matched.filter("entry_no > same_as").select(
        "patient_id", "entry_no", "same_as", "street_key"
    )
