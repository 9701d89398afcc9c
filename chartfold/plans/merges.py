"""Transitive resolution of merged patient IDs (IPPs), beyond the Gold layer's single hop."""

from pyspark.sql import DataFrame, SparkSession

from chartfold.fhir.resource import (
    build_patient_documents,
    build_redirect_documents,
    with_patient_id,
)
from chartfold.operators import merges
from chartfold.operators.persons import consolidate
from chartfold.operators.verdicts import apply_verdicts
from chartfold.plans.inputs import SourceTables, output_path
from chartfold.session import map_concurrently
from chartfold.sources.schemas import CROSSWALK
from chartfold.sources.scratch import materialize
from chartfold.sources.tables import write_lines, write_parquet, write_table_and_lines


def ipp_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve merge chains of any length to their root IPP, handling conflicts and cycles.

    If an IPP has conflicting merges, the latest is used. A chain that reaches a cycle is flagged
    ``cyclic`` and resolves to the smallest IPP in the cycle.
    """
    return merges.resolve_chains(SourceTables(spark, folder).crosswalk)


def gold_chained_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write Patient NDJSON with merges resolved transitively, so a person merged twice has one document."""
    silver = SourceTables(spark, folder).silver
    documents = build_patient_documents(
        consolidate(silver, merges.build_transitive_links(silver.crosswalk))
    )
    return with_patient_id(
        write_lines(documents, output_path(spark, output, "gold/patients_fhir_chained"))
    )


def crosswalk_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Propose a crosswalk without chains, cycles or conflicts, so every IPP resolves in one hop."""
    repaired = merges.repair_crosswalk(SourceTables(spark, folder).crosswalk)
    return write_parquet(
        repaired, output_path(spark, output, "proposals/repaired_crosswalk")
    )


def clerk_verdicts_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Revert merges rejected by reviewers, merge confirmed duplicates and return the IPP-to-person mapping.

    IPPs with conflicting verdicts are flagged ``disputed`` and are not merged further. Writes the
    corrected crosswalk (a drop-in replacement for the source table), the reverted and new merges, and
    the verdicts within each disputed group.
    """
    tables = SourceTables(spark, folder)
    root = output_path(spark, output, "verdicts")
    result = apply_verdicts(tables.crosswalk, tables.raw("reviewed_pairs"))
    output_tables = {
        f"{CROSSWALK.name}.parquet": result.crosswalk,
        "merges_undone": result.merges_undone,
        "merges_made": result.merges_made,
        "disputes": result.disputes,
    }
    map_concurrently(
        spark,
        lambda name: write_parquet(output_tables[name], f"{root}/{name}"),
        output_tables,
    )
    return result.numbers


def fhir_merge_redirects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an inactive Patient for each merged IPP, so systems still using that IPP can resolve the person.

    Each redirect links directly to a published person, regardless of chain length. IPPs that resolve to
    no published person are written to ``gold/redirects/unresolved``.
    """
    tables = SourceTables(spark, folder)
    root = output_path(spark, output, "gold/redirects")
    retired_ipps = materialize(
        merges.resolve_retired_numbers(tables.masters, tables.links), "retired"
    )
    write_parquet(
        retired_ipps.filter("replaced_by IS NULL").select("ipp"), f"{root}/unresolved"
    )
    return write_table_and_lines(
        build_redirect_documents(retired_ipps.filter("replaced_by IS NOT NULL")), root
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of IPPs linked by merges or a shared valid national ID.

    The cluster ID is its smallest IPP. A cluster spanning several Gold persons suggests missing merges.
    """
    tables = SourceTables(spark, folder)
    return merges.cluster_numbers(
        tables.patients, tables.crosswalk, tables.raw("external_ids")
    )


def missed_oppositions(spark: SparkSession, folder: str) -> DataFrame:
    """Find persons published without a research opt-out although a transitively linked IPP has one.

    Gold resolves only one hop, so these persons may be included in research against their wishes. Links
    are treated as undirected; ``opposing_ipp`` is the nearest IPP with an opt-out.
    """
    tables = SourceTables(spark, folder)
    return merges.find_transitive_oppositions(
        tables.patients, tables.crosswalk, tables.answers
    )
