"""Consolidation of Gold persons: master record, addresses and opposition in one typed row."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.functions.codes import fhir_gender
from chartfold.operators.addresses import (
    to_address_list,
    get_ranked_addresses,
    deduplicate_ranked_addresses,
    get_distinct_entries,
    sortable_entry,
)
from chartfold.operators.crosswalk import (
    attach_person,
    build_merge_bloom_filter,
    build_person_links,
    find_hot_persons_by_rows,
)
from chartfold.operators.frames import union_all
from chartfold.operators.opposition import compute_opposition_flags
from chartfold.operators.sieve import BloomFilter
from chartfold.operators.skew import (
    HotKeys,
    Transform,
    get_hot_key_threshold,
    estimate_input_bytes,
    look_up,
)
from chartfold.operators.survivorship import (
    survivor_candidate,
    select_master_records,
    select_named_survivors,
    ranked_record,
)
from chartfold.session import map_concurrently
from chartfold.sources.schemas import PATIENTS, Datasets
from chartfold.sources.scratch import materialize

# Inputs smaller than this times the hot key threshold hold no list large enough to justify an extra job to skip it.
_LIST_ITEM_BYTES = 100


def _published_identity_columns() -> list[Column]:
    """Map master record columns to the published schema. A person is active unless a death date is known."""
    return [
        F.col("nom_naissance").alias("family"),
        F.col("prenoms").alias("given"),
        fhir_gender(F.col("sexe")).alias("gender"),
        F.col("date_naissance").alias("birth_date"),
        F.col("date_deces").alias("death_date"),
        F.isnull("date_deces").alias("active"),
    ]


def build_identities(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Build the Gold persons without their addresses and opposition."""
    return select_master_records(patients, links).select(
        "patient_id", *_published_identity_columns()
    )


def with_opposition(
    persons: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``opposed``, which is false for persons who never answered."""
    joined = persons.join(
        compute_opposition_flags(answers, links), "patient_id", "left"
    )
    return joined.withColumn("opposed", F.col("opposed").eqNullSafe(True))


def _aggregate_facts(
    facts: DataFrame, key: str, ranked_col: str, list_cols: Collection[str]
) -> DataFrame:
    """Aggregate per key: the minimum ``ranked_col``, any ``opposed`` flag, and each list's sorted distinct items."""
    return facts.groupBy(key).agg(
        F.min(ranked_col).alias(ranked_col),
        F.bool_or("opposed").alias("opposed"),
        *[F.sort_array(F.collect_set(name)).alias(name) for name in list_cols],
    )


def _build_facts(
    key: str,
    records: DataFrame,
    answers: DataFrame,
    list_sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Union the inputs into one table where each row has the ``key`` and a record, an opposition or a list item."""
    oppositions = answers.filter("opposition = 'O'").selectExpr(key, "true AS opposed")
    items = [
        df.selectExpr(key, f"struct(* EXCEPT ({key})) AS {name}")
        for name, df in list_sources.items()
    ]
    return union_all([records, oppositions, *items], fill=True)


def _aggregate_persons(
    facts: DataFrame, further_lists: Collection[str] = ()
) -> DataFrame:
    """Aggregate facts keyed by ``patient_id`` into Gold persons."""

    def when_non_empty(name: str, value: Column) -> Column:
        return F.when(F.array_size(name) > 0, value)

    return select_named_survivors(
        _aggregate_facts(
            facts, "patient_id", "candidate", ["sightings", *further_lists]
        )
    ).select(
        "patient_id",
        *_published_identity_columns(),
        when_non_empty(
            "sightings",
            to_address_list(deduplicate_ranked_addresses(F.col("sightings"))),
        ).alias("address"),
        F.isnotnull("opposed").alias("opposed"),
        *[when_non_empty(name, F.col(name)).alias(name) for name in further_lists],
    )


def _is_large(silver: Datasets) -> bool:
    return (
        estimate_input_bytes(silver.addresses)
        >= get_hot_key_threshold(silver.addresses) * _LIST_ITEM_BYTES
    )


def _find_unpublished_hot_persons(silver: Datasets, links: DataFrame) -> HotKeys | None:
    """Find persons that are hot keys in the addresses but have no usable record, and so are not published."""
    hot = find_hot_persons_by_rows(silver.addresses, links)
    if not hot:
        return None
    direct_records = silver.patients.filter(hot.named("ipp").test())
    records = direct_records.union(
        BloomFilter(links.filter(hot.test()).select("ipp")).passed(silver.patients)
    )
    published = (
        select_master_records(records, links)
        .filter(hot.test())
        .select(F.xxhash64("patient_id"))
        .collect()
    )
    return replace(
        hot, hashes=tuple(set(hot.hashes) - {value for (value,) in published})
    )


def _exclude_persons(df: DataFrame, links: DataFrame, persons: HotKeys) -> DataFrame:
    """Drop the rows that belong exclusively to the given persons."""
    by_ipp = attach_person(df.select("ipp").distinct(), links).groupBy("ipp")
    excluded_ipps = (
        by_ipp.agg(F.bool_and(persons.test()).alias("theirs"))
        .filter("theirs")
        .select("ipp")
    )
    return look_up(
        df.filter("ipp IS NOT NULL"),
        materialize(excluded_ipps, "numbers"),
        ["ipp"],
        "left_anti",
    )


def _attach_facts_via_links(
    facts: DataFrame, links: DataFrame, list_cols: Collection[str]
) -> DataFrame:
    """Aggregate the facts per IPP and join them to each linked person."""
    per_ipp = attach_person(_aggregate_facts(facts, "ipp", "record", list_cols), links)
    # Explode the lists so items can be deduplicated across a person's IPPs. Only the first row keeps the record.
    exploded = per_ipp.select(
        "*", F.posexplode_outer(F.arrays_zip(*list_cols)).alias("item_no", "items")
    )
    candidate = F.when(
        F.expr("record IS NOT NULL AND coalesce(item_no, 0) = 0"), survivor_candidate()
    ).alias("candidate")
    return exploded.select("patient_id", candidate, "opposed", "items.*")


def _attach_unmerged_facts(facts: DataFrame, list_cols: Collection[str]) -> DataFrame:
    """Use each unmerged IPP as its own ``patient_id``. It is the person's only IPP, so its status is irrelevant."""
    keyed = facts.filter("ipp IS NOT NULL").selectExpr(
        "*", "ipp AS patient_id", "boolean(NULL) AS is_deprecated"
    )
    return keyed.select(
        "patient_id",
        F.when(F.isnotnull("record"), survivor_candidate()).alias("candidate"),
        "opposed",
        *list_cols,
    )


def consolidate(
    silver: Datasets, links: DataFrame | None = None, **further_lists: DataFrame
) -> DataFrame:
    """Build one row per Gold person. ``links`` overrides the default single-hop crosswalk links.

    Each DataFrame in ``further_lists`` holds ``ipp`` and value columns, and adds a column with the
    person's sorted distinct values. Lists with no items are null rather than empty.

    Records, addresses and oppositions are unioned into one table of facts, which is aggregated per IPP,
    joined to the links and aggregated per person, so any number of sources take two shuffles and one join.
    Map-side aggregation before each shuffle reduces a catch-all IPP to the values its document will
    contain. No address list is built for a catch-all that is not published.

    In large datasets, the facts of IPPs not involved in any merge skip the first shuffle and the join.
    """
    if links is None:
        links = build_person_links(silver.crosswalk)
    list_cols = ["sightings", *further_lists]

    def build_ipp_facts(
        addresses: DataFrame, row_filter: Transform = lambda df: df
    ) -> DataFrame:
        records = row_filter(silver.patients).select(
            "ipp", ranked_record().alias("record")
        )
        items = [
            get_ranked_addresses(row_filter(addresses)),
            *map(row_filter, further_lists.values()),
        ]
        return _build_facts(
            "ipp", records, row_filter(silver.answers), dict(zip(list_cols, items))
        )

    if not _is_large(silver):
        return _aggregate_persons(
            _attach_facts_via_links(
                build_ipp_facts(silver.addresses), links, list_cols
            ),
            further_lists,
        )
    merge_filter = build_merge_bloom_filter(links)
    links = materialize(merge_filter.passed(links), "links")
    unpublished = _find_unpublished_hot_persons(silver, links)
    addresses = (
        _exclude_persons(silver.addresses, links, unpublished)
        if unpublished
        else silver.addresses
    )
    linked = _attach_facts_via_links(
        build_ipp_facts(addresses, merge_filter.passed), links, list_cols
    )
    attached = linked.unionByName(
        _attach_unmerged_facts(
            build_ipp_facts(addresses, merge_filter.rejected), list_cols
        )
    )
    return _aggregate_persons(
        attached.filter(~unpublished.test()) if unpublished else attached, further_lists
    )


def consolidate_selection(selection: Datasets) -> DataFrame:
    """Run ``consolidate`` on rows looked up in Silver, evaluating each lookup only once.

    Large datasets are consolidated in several passes, so the required rows and columns are materialized first.
    """
    if not _is_large(selection):
        return consolidate(selection)
    pruned = Datasets(
        selection.patients.select(*PATIENTS.columns).drop("nom_usuel"),
        selection.addresses.drop("date_debut", "date_fin"),
        selection.crosswalk.select("ipp", "ipp_principal", "is_deprecated"),
        selection.answers.filter("opposition = 'O'").select("ipp", "opposition"),
    )
    staged = Datasets(
        *map_concurrently(
            pruned.patients.sparkSession,
            lambda df: materialize(df, "selection"),
            pruned,
        )
    )
    links = build_person_links(staged.crosswalk)
    # A selection can be too small to trigger hot key detection in consolidate, yet contain all rows of a catch-all IPP.
    if not _is_large(staged) and (
        unpublished := _find_unpublished_hot_persons(staged, links)
    ):
        staged = staged._replace(
            addresses=_exclude_persons(staged.addresses, links, unpublished)
        )
    return consolidate(staged, links)


def consolidate_attached(
    records: DataFrame, addresses: DataFrame, answers: DataFrame
) -> DataFrame:
    """Consolidate Silver rows that already have a ``patient_id``, using one shuffle and no join."""
    candidates = records.withColumn("record", ranked_record()).select(
        "patient_id", survivor_candidate().alias("candidate")
    )
    list_sources = {"sightings": get_ranked_addresses(addresses, "patient_id")}
    return _aggregate_persons(
        _build_facts("patient_id", candidates, answers, list_sources)
    )


def build_flat_persons(silver: Datasets) -> DataFrame:
    """Build Gold persons with a flat schema: concatenated given names, the first address and an address count."""
    links = build_person_links(silver.crosswalk)
    addresses = (
        get_distinct_entries(silver.addresses, links)
        .groupBy("patient_id")
        .agg(F.min(sortable_entry()).alias("first"), F.count("*").alias("entries"))
    )
    persons = with_opposition(
        build_identities(silver.patients, links), silver.answers, links
    )
    return persons.join(addresses, "patient_id", "left").selectExpr(
        "patient_id",
        "family",
        "array_join(given, ',') AS given_names",
        "gender",
        "birth_date",
        "death_date",
        "active",
        "opposed",
        "first.line",
        "first.postal_code",
        "first.city",
        "first.country",
        "int(coalesce(entries, 0)) AS address_count",
    )
