"""Transitive resolution of patient number (IPP) merges, beyond the single hop that Gold follows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.functions.text import labels_where
from chartfold.operators.cleaning import parse_patient_numbers
from chartfold.operators.contacts import get_national_identifiers
from chartfold.operators.crosswalk import build_person_links
from chartfold.operators.frames import union_all
from chartfold.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_marked_nodes,
)
from chartfold.operators.ordering import first_per_key
from chartfold.operators.persons import with_opposition
from chartfold.operators.skew import salted_join, with_group_aggregates
from chartfold.operators.survivorship import select_master_records
from chartfold.sources.scratch import materialize


def _get_merge_edges(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.selectExpr("ipp AS a", "ipp_principal AS b")


def _get_crosswalk_numbers(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.selectExpr("explode(array(ipp, ipp_principal)) AS ipp")


def _find_merge_roots(crosswalk: DataFrame) -> DataFrame:
    """Find the root of each merged IPP's chain.

    Conflicting merges are resolved by latest modification date (nulls last), then lowest principal IPP.
    """
    order = [F.desc_nulls_last("date_modification"), "ipp_principal"]
    merges = first_per_key(crosswalk.filter("ipp != ipp_principal"), ["ipp"], order)
    roots = find_roots(merges.selectExpr("ipp AS node", "ipp_principal AS successor"))
    return roots.withColumnRenamed("node", "ipp")


def resolve_chains(crosswalk: DataFrame) -> DataFrame:
    """Resolve every crosswalk IPP to the root of its merge chain, adding ``root_ipp``, ``hops`` and ``cyclic``."""
    ipps = _get_crosswalk_numbers(crosswalk).dropna().distinct()
    return ipps.join(_find_merge_roots(crosswalk), "ipp", "left").selectExpr(
        "ipp",
        "coalesce(root, ipp) AS root_ipp",
        "int(coalesce(hops, 0)) AS hops",
        "cyclic IS TRUE AS cyclic",
    )


def build_transitive_links(crosswalk: DataFrame) -> DataFrame:
    """Link each IPP to exactly one person, the root of its merge chain."""
    statuses = (
        crosswalk.filter("ipp IS NOT NULL")
        .groupBy("ipp")
        .agg(F.bool_and("is_deprecated").alias("is_deprecated"))
    )
    links = statuses.join(_find_merge_roots(crosswalk), "ipp", "left")
    return materialize(
        links.selectExpr("ipp", "coalesce(root, ipp) AS patient_id", "is_deprecated"),
        "links",
    )


def repair_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Return a Silver crosswalk without anomalies: one row per IPP, pointing directly to the root of its chain.

    An IPP is deprecated if and only if it points to another. ``repairs`` lists the fixes applied:
    the row was ``added`` for a principal that had none, ``deduplicated``, ``repointed``, or had
    its ``status`` corrected.
    """
    target = F.coalesce("ipp_principal", "ipp")
    original_stats = (
        crosswalk.filter("ipp IS NOT NULL")
        .groupBy("ipp")
        .agg(
            F.count("*").alias("rows"),
            F.min(target).alias("least_target"),
            F.max(target).alias("greatest_target"),
            F.count_if("is_deprecated").alias("deprecated_rows"),
            F.expr("count_if(statut = 'ACTIF') AS active_rows"),
            F.expr("string(max(to_date(date_modification))) AS date_modification"),
        )
    )
    repairs = {
        "added": F.isnull("rows"),
        "deduplicated": F.col("rows") > 1,
        "repointed": F.expr("least_target != root_ipp OR greatest_target != root_ipp"),
        "status": F.expr("if(hops > 0, deprecated_rows, active_rows) < rows"),
    }
    return (
        resolve_chains(crosswalk)
        .join(original_stats, "ipp", "left")
        .withColumn("repairs", F.array_join(labels_where(repairs), ","))
        .selectExpr(
            "ipp",
            "if(hops > 0, 'DEPRECIE', 'ACTIF') AS statut",
            "if(hops > 0, root_ipp, NULL) AS ipp_principal",
            "date_modification",
            "hops > 0 AS is_deprecated",
            "repairs",
        )
    )


def _aggregate_bounds(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy("node").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )


def _propagate_successor_bounds(
    edges: DataFrame, bounds: DataFrame, how: str = "inner"
) -> DataFrame:
    """For each ``(node, successor)`` edge, return the successor's ``least`` and ``greatest`` reachable person IDs."""
    joined = salted_join(
        edges, bounds.withColumnRenamed("node", "successor"), ["successor"], how
    )
    return joined.select(*bounds.columns)


def resolve_retired_numbers(masters: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve each merged IPP that is not a Gold person to the first Gold person on each of its merge paths.

    ``replaced_by`` is the lowest of these IDs, or null if there is none. ``ambiguous`` is true if conflicting
    merges lead to several. Linear chains are resolved by pointer doubling; only conflicting merges take a pass each.
    """
    persons = masters.selectExpr(
        "patient_id AS node", "patient_id AS least", "patient_id AS greatest"
    )
    persons = materialize(persons, "persons")
    edges = links.filter("ipp != patient_id").selectExpr(
        "ipp AS node", "patient_id AS successor"
    )
    edges = materialize(salted_join(edges, persons, ["node"], "left_anti"), "merges")
    edges = with_group_aggregates(edges, ["node"], {"rivals": F.count("*")})
    chain_roots = find_roots(edges.filter("rivals = 1")).selectExpr(
        "node", "root AS successor"
    )
    forks = salted_join(
        edges.filter("rivals > 1"), chain_roots.toDF("successor", "end"), ["successor"]
    )
    forks = materialize(
        forks.selectExpr("node", "coalesce(end, successor) AS successor"), "forks"
    )

    fork_bounds = frontier = materialize(
        _aggregate_bounds(_propagate_successor_bounds(forks, persons)), "reached"
    )
    while not frontier.isEmpty():
        updated = materialize(
            _aggregate_bounds(
                fork_bounds.union(_propagate_successor_bounds(forks, frontier))
            ),
            "reached",
        )
        fork_bounds, frontier = updated, updated.subtract(fork_bounds)
    bounds = _aggregate_bounds(
        _propagate_successor_bounds(
            chain_roots.union(forks), persons.union(fork_bounds), "left"
        )
    )
    return bounds.selectExpr(
        "node AS ipp", "least AS replaced_by", "(least < greatest) IS TRUE AS ambiguous"
    )


def cluster_numbers(
    patients: DataFrame, crosswalk: DataFrame, external_ids: DataFrame
) -> DataFrame:
    """Assign every IPP to a cluster connected by merges and shared valid national identifiers.

    IPPs that share a national identifier are each linked to the lowest one. This keeps the edge
    count linear in the group size, whereas linking every pair would be quadratic.
    """
    national_ids = get_national_identifiers(external_ids).filter("ipp IS NOT NULL")
    shared_id_edges = with_group_aggregates(
        national_ids, ["id_value"], {"b": F.min("ipp")}
    ).selectExpr("ipp AS a", "b")
    components = materialize(
        connected_components(_get_merge_edges(crosswalk).union(shared_id_edges)),
        "components",
    )
    clusters = with_group_aggregates(
        components, ["component"], {"least": F.min("node"), "size": F.count("*")}
    )
    sources = (
        patients,
        parse_patient_numbers(external_ids, "ipp"),
        _get_crosswalk_numbers(crosswalk),
    )
    ipps = union_all([df.select("ipp") for df in sources])
    return (
        ipps.dropna()
        .distinct()
        .join(clusters.withColumnRenamed("node", "ipp"), "ipp", "left")
        .selectExpr(
            "ipp",
            "coalesce(least, ipp) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def find_transitive_oppositions(
    patients: DataFrame, crosswalk: DataFrame, answers: DataFrame
) -> DataFrame:
    """Find Gold persons published as not opposed whose merge links lead to an IPP with an opposition."""
    links = build_person_links(crosswalk)
    not_opposed = with_opposition(
        select_master_records(patients, links).select("patient_id"), answers, links
    ).filter("NOT opposed")
    opposed_nodes = answers.filter("opposition = 'O' AND ipp IS NOT NULL").selectExpr(
        "ipp AS node"
    )
    nearest_opposed = find_nearest_marked_nodes(
        _get_merge_edges(crosswalk), opposed_nodes
    ).selectExpr(
        "node AS patient_id", "origin AS opposing_ipp", "int(distance) AS distance"
    )
    return nearest_opposed.join(not_opposed, "patient_id", "left_semi")
