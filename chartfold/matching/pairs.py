"""Generate candidate pairs without a full cross join.

Persons with equal traits are first deduplicated into one *identity*, so copies are compared only once.
Identities are paired only if they share a selective signature. Groups that are still large are split
into tiles, each with its own join key, so they are neither truncated nor processed by a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartfold.operators.skew import (
    find_hot_keys,
    repartition_by_row_count,
    join_pair_sides,
    with_group_aggregates,
)
from chartfold.sources.scratch import materialize

TILE_SIZE = 256


def _tiled_join(
    probe_df: DataFrame, members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Join ``probe_df`` to ``members`` on ``group_col``, salted by tile. Both must include the group's ``size``."""
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    replicated = probe_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop("size")
    salted_members = members.select(
        group_col, member_col, F.pmod(F.xxhash64(member_col), num_tiles).alias("tile")
    )
    # Force a sort-merge join: a broadcast would generate all of a group's pairs in the tasks that read its probe rows.
    return replicated.join(salted_members.hint("merge"), [group_col, "tile"]).drop(
        "tile"
    )


def _find_shared_signatures(
    df: DataFrame, id_col: str, signatures: Column, block: str | None
) -> DataFrame:
    """Return ``id_col``, ``signature`` and group ``size`` for every signature that occurs more than once."""

    def explode_signatures(subset: DataFrame, *extra_cols: str) -> DataFrame:
        return subset.select(
            *extra_cols, id_col, F.explode(signatures).alias("signature")
        )

    def count_across_partitions(subset: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(subset, ["signature"], via=explode_signatures)
        return with_group_aggregates(
            explode_signatures(subset), ["signature"], {"size": F.count("*")}, hot_keys
        )

    def count_within_blocks(subset: DataFrame) -> DataFrame:
        partitioned = repartition_by_row_count(subset, block).withColumn(
            "size", F.count("*").over(Window.partitionBy(block))
        )
        group_size = F.count("*").over(Window.partitionBy("signature", block))
        return (
            explode_signatures(partitioned.filter("size > 1"), block)
            .withColumn("size", group_size)
            .drop(block)
        )

    with_sizes = (
        find_hot_keys(df, [block]).split(
            df, count_within_blocks, count_across_partitions
        )
        if block
        else count_across_partitions(df)
    )
    return materialize(with_sizes.filter("size > 1"), "shared-signatures", dense=True)


def find_pairs_sharing_signature(
    df: DataFrame, id_col: str, signatures: Column, block: str | None = None
) -> DataFrame:
    """Return all distinct pairs ``a < b`` of ``id_col`` values whose ``signatures`` arrays overlap.

    ``block`` names a column that is equal for all rows sharing a signature. If given, the input rows are
    shuffled instead of their many exploded signatures, except in blocks too large for one task.
    """
    shared_signatures = _find_shared_signatures(df, id_col, signatures, block)
    joined = _tiled_join(
        shared_signatures.withColumnRenamed(id_col, "a"),
        shared_signatures.withColumnRenamed(id_col, "b"),
        "signature",
        "b",
    )
    return joined.filter("a < b").select("a", "b").distinct()


class IdentityGroups:
    """Persons grouped by equal, non-null ``traits``. Each group's ``identity`` is its lowest ``patient_id``."""

    def __init__(self, persons: DataFrame, traits: Sequence[str]):
        self.traits = list(traits)
        persons = materialize(persons.select("patient_id", *traits), "persons")
        aggregates = {"identity": F.min("patient_id"), "size": F.count("*")}
        self.members = materialize(
            with_group_aggregates(persons, traits, aggregates), "identities"
        )
        self.distinct = self.members.filter("patient_id = identity").drop("patient_id")

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Replace ``a`` and ``b`` in identity pairs with structs of ``identity``, ``size`` and the traits."""
        identity_traits = self.distinct.select(
            "identity", F.struct("identity", "size", *self.traits).alias("traits")
        )
        return join_pair_sides(materialize(pairs, "pairs"), identity_traits).selectExpr(
            "traits_a AS a", "traits_b AS b"
        )

    def person_pairs(
        self, identity_pairs: DataFrame, exact_match_metrics: Mapping[str, int | float]
    ) -> DataFrame:
        """Expand scored identity pairs into person pairs ``patient_a < patient_b``, adding those within each identity.

        ``exact_match_metrics`` maps each metric column to its value for persons with equal traits.
        """
        cross_identity = identity_pairs.selectExpr(
            "a.identity", "b.identity AS other", "b.size", *exact_match_metrics
        )
        same_identity = self.distinct.filter("size > 1").select(
            "identity",
            F.col("identity").alias("other"),
            "size",
            *[F.lit(value) for value in exact_match_metrics.values()]
        )
        probe_df = cross_identity.union(same_identity).join(
            self.members.selectExpr("identity", "patient_id AS a"), "identity"
        )
        joined = _tiled_join(
            probe_df,
            self.members.selectExpr("identity AS other", "patient_id AS b", "size"),
            "other",
            "b",
        )
        return joined.filter("identity != other OR a < b").selectExpr(
            "least(a, b) AS patient_a",
            "greatest(a, b) AS patient_b",
            *exact_match_metrics
        )
