"""Build the index that an API uses to serve FHIR Patient searches.

The index is built from the documents' source rows, which avoids collecting a person's values into a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.fhir.resource import DEFAULT_STYLE, DocumentStyle
from chartfold.functions.names import UNKNOWN_NAME
from chartfold.functions.text import fold
from chartfold.operators.contacts import get_distinct_values_per_person
from chartfold.operators.crosswalk import attach_person, build_person_links
from chartfold.operators.frames import union_all
from chartfold.operators.persons import build_identities
from chartfold.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_aggregates,
)
from chartfold.session import run_concurrently
from chartfold.sources.by_key import build_sorted_writer
from chartfold.sources.schemas import Datasets
from chartfold.sources.scratch import materialize

# Search parameters that are matched ignoring case, spaces, hyphens and accents.
NORMALIZED_PARAMETERS = ("family", "given", "address-city", "address-postalcode")

_TERM_COLUMNS = ("search_parameter", "search_value")


def _normalize_search_value(parameter: str, value: Column) -> Column:
    return fold(value) if parameter in NORMALIZED_PARAMETERS else value


def _unpivot_terms(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return df.select(
        key, F.stack(F.lit(len(values)), *stack_args).alias(*_TERM_COLUMNS)
    ).filter("search_value != ''")


def _build_terms(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    return _unpivot_terms(
        df,
        key,
        {name: _normalize_search_value(name, value) for name, value in values.items()},
    )


def _format_token(system: Column, value: Column) -> Column:
    return F.concat(system, F.lit("|"), value)


def _with_normalized_names(persons: DataFrame) -> DataFrame:
    given = F.transform(
        F.array_remove("given", UNKNOWN_NAME),
        lambda name: _normalize_search_value("given", name),
    )
    return persons.withColumns(
        {
            "family": _normalize_search_value("family", F.col("family")),
            "given": F.array_distinct(given),
        }
    )


def _build_identity_terms(persons: DataFrame, style: DocumentStyle) -> DataFrame:
    """Build terms for name-normalized persons in one scan, emitting scalar fields only with the first given name."""
    scalar_fields = {
        "family": F.col("family"),
        "gender": F.col("gender"),
        "birthdate": F.col("birth_date"),
        "death-date": F.col("death_date"),
        "identifier": _format_token(
            F.lit(style.ipp_system), F.col("patient_id").cast("string")
        ),
    }
    exploded = persons.select("*", F.posexplode_outer("given").alias("name_no", "name"))
    first_row_fields = {
        name: F.when(F.expr("coalesce(name_no, 0) = 0"), value)
        for name, value in scalar_fields.items()
    }
    return _unpivot_terms(
        exploded, "patient_id", {"given": F.col("name"), **first_row_fields}
    )


def _find_hot_keys(ipps: DataFrame, links: DataFrame) -> HotKeys:
    """Find hot keys for both ``ipp`` and ``patient_id`` from a single sample."""

    def explode_join_keys(sample: DataFrame) -> DataFrame:
        return attach_person(sample, links).selectExpr(
            "explode(array_distinct(array(ipp, patient_id))) AS ipp"
        )

    return find_hot_keys(ipps, ["ipp"], via=explode_join_keys)


def _range_partition_and_count(terms: DataFrame, *keys: str) -> DataFrame:
    """Range-partition, sort and count rows per key in a single shuffle. The keys must not be skewed."""
    partitioned = terms.repartitionByRange(*keys).sortWithinPartitions(
        *keys, "patient_id"
    )
    return with_group_aggregates(
        partitioned, keys, {"match_count": F.count("*")}, HotKeys(keys, (), 1)
    )


def _with_match_counts(terms: DataFrame) -> DataFrame:
    """Add ``match_count``. Hot terms are split by ``patient_id``, so their totals are computed separately and broadcast."""
    hot_keys = find_hot_keys(terms, _TERM_COLUMNS)
    if not hot_keys:
        return _range_partition_and_count(terms, *_TERM_COLUMNS)
    salted = terms.withColumn("_spread", F.when(hot_keys.test(), F.col("patient_id")))
    totals = (
        terms.filter(hot_keys.test())
        .groupBy(*_TERM_COLUMNS)
        .agg(F.count("*").alias("_total"))
    )
    counted = _range_partition_and_count(salted, *_TERM_COLUMNS, "_spread").join(
        F.broadcast(totals), list(_TERM_COLUMNS), "left"
    )
    return counted.withColumn("match_count", F.coalesce("_total", "match_count"))


def build_search_terms(
    silver: Datasets,
    telecoms: DataFrame,
    identifiers: DataFrame,
    style: DocumentStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Return one row per parameter, value and Gold person, with the number of matching persons in ``match_count``.

    The result is sorted and range-partitioned by term. A frequent value spans several partitions.
    """
    links = materialize(build_person_links(silver.crosswalk), "links")
    system = F.concat(F.lit(style.identifier_system_prefix), F.lower("id_type"))
    address_fields = {
        "address-city": F.col("ville"),
        "address-postalcode": F.col("code_postal"),
    }
    identifier_terms = _build_terms(
        identifiers, "ipp", {"identifier": _format_token(system, F.col("id_value"))}
    )
    contact_terms = identifier_terms.unionByName(telecoms.toDF("ipp", *_TERM_COLUMNS))
    # Weight each address by the number of terms it can produce, to avoid normalizing them just for the sample.
    ipps = contact_terms.select("ipp").union(
        silver.addresses.select(F.explode(F.array_repeat("ipp", len(address_fields))))
    )
    persons, hot_keys = run_concurrently(
        links.sparkSession,
        lambda: materialize(
            _with_normalized_names(build_identities(silver.patients, links)), "persons"
        ),
        lambda: _find_hot_keys(ipps, links),
    )
    person_terms = get_distinct_values_per_person(
        union_all(
            [_build_terms(silver.addresses, "ipp", address_fields), contact_terms]
        ),
        links,
        hot_keys,
    )
    gold_terms = salted_join(
        person_terms,
        persons.select("patient_id"),
        ["patient_id"],
        "inner",
        hot_keys.named("patient_id"),
    )
    terms = union_all(
        [_build_identity_terms(persons, style), materialize(gold_terms, "terms")]
    )
    return _with_match_counts(terms).select(*_TERM_COLUMNS, "patient_id", "match_count")


def write_index(terms: DataFrame, path: str) -> DataFrame:
    """Write the terms partitioned by search parameter, with one file per range partition from ``build_search_terms``."""
    writer = build_sorted_writer(terms, *_TERM_COLUMNS).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy("search_parameter").parquet(path)
    return (
        terms.sparkSession.read.schema(terms.schema)
        .parquet(path)
        .select(*terms.columns)
    )


def search(index: DataFrame, parameter: str, value: str) -> DataFrame:
    """Look up a user-entered value in a stored index. Only Parquet pages that may contain it are read."""
    normalized_value = _normalize_search_value(parameter, F.lit(value))
    return index.filter(
        (F.col("search_parameter") == parameter)
        & (F.col("search_value") == normalized_value)
    )
