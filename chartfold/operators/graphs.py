"""Graph algorithms over patient number links, with iteration counts logarithmic in the path length.

Every iteration is materialized to shared storage, so a lost executor costs one task and plans stay shallow.
A catch-all patient number is a node with a very high in-degree, so every join on such a node is salted.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.operators.frames import union_all
from chartfold.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_pair_sides,
    salted_join,
)
from chartfold.sources.scratch import materialize


def _run_pointer_jumping(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run pointer jumping on ``(node, ahead, hops)`` rows until convergence.

    Returns the nodes whose path terminates at ``ahead`` and the nodes whose path enters a cycle.
    For the latter, ``lowest`` holds the smallest reachable node and the hops to first reach it.
    """
    non_terminal_nodes = steps.selectExpr("node AS ahead", "true AS goes_on")
    state = salted_join(steps, non_terminal_nodes, ["ahead"]).selectExpr(
        "node",
        "ahead",
        "hops",
        "struct(ahead AS node, hops) AS lowest",
        "goes_on IS NULL AS ended",
        "true AS changed",
    )
    terminated = []
    while True:
        state = materialize(state, "walks")
        terminated.append(state.filter("ended"))
        active = state.filter("NOT ended")
        # If no path terminates in an iteration, only cyclic paths remain. If no minimum decreases, all are final.
        if not state.selectExpr("any(NOT ended) AND any(changed)").first()[0]:
            return union_all(terminated), active
        successor_states = union_all([*terminated[:-1], state]).selectExpr(
            "node AS ahead", "struct(*) AS onward"
        )
        state = salted_join(active, successor_states, ["ahead"], "inner").selectExpr(
            "node",
            "onward.ahead",
            "hops + onward.hops AS hops",
            "least(lowest, struct(onward.lowest.node, hops + onward.lowest.hops AS hops)) AS lowest",
            "onward.ended",
            "onward.ended OR onward.lowest.node < lowest.node AS changed",
        )


def find_roots(successors: DataFrame) -> DataFrame:
    """Return each node's ``root``, ``hops`` to it and ``cyclic`` flag, given one ``(node, successor)`` row per node.

    The root is the reachable node with no successor or, if the path enters a cycle, the smallest
    node on that cycle.
    """
    steps = materialize(
        successors.selectExpr("node", "successor AS ahead", "1L AS hops"), "successors"
    )
    terminated, cyclic_paths = _run_pointer_jumping(steps)
    # The smallest node on a cycle is its own ``lowest``. Every other cyclic path leads to such a node.
    cycle_roots = cyclic_paths.filter("lowest.node = node").selectExpr(
        "node", "node AS ahead", "0L AS hops"
    )
    steps_to_lowest = cyclic_paths.filter("lowest.node != node").selectExpr(
        "node", "lowest.node AS ahead", "lowest.hops"
    )
    paths_to_cycle_roots, _ = _run_pointer_jumping(steps_to_lowest)
    results = [(terminated, False), (cycle_roots, True), (paths_to_cycle_roots, True)]
    return union_all(
        [
            df.selectExpr("node", "ahead AS root", "hops", f"{cyclic} AS cyclic")
            for df, cyclic in results
        ]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", *attribute_cols)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a nearby leader that many of its neighbours share.

    Each node picks its neighbour with the lowest hash. The leader is that neighbour or the neighbour's own
    pick, whichever hashes lower. Hashing keeps chains of ascending node ids from being a worst case.
    """

    def hash_node(name: str) -> Column:
        return F.xxhash64(name, F.lit(seed))

    picks = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min_by("other", hash_node("other")).alias("pick"))
    )
    picks = materialize(picks, "picks")
    leader = F.when(
        hash_node("pick") < hash_node("second_pick"), F.col("pick")
    ).otherwise(F.col("second_pick"))
    second_picks = picks.selectExpr("node AS pick", "pick AS second_pick")
    return salted_join(picks, second_picks, ["pick"], "inner").select(
        "node", leader.alias("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another by the undirected ``(a, b)`` edges.

    Each iteration contracts neighbouring nodes into their leader, so the graph shrinks geometrically and
    the total cost is a small multiple of the first iteration. A component is identified by one of its nodes.
    """
    levels = []
    for seed in count():
        edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(edges, "edges")
        if edges.isEmpty():
            break
        leaders = _elect_leaders(edges, seed)
        levels.append(leaders)
        edges = join_pair_sides(edges, leaders).selectExpr(
            "leader_a AS a", "leader_b AS b"
        )
    components = (
        levels.pop().toDF("node", "component")
        if levels
        else edges.toDF("node", "component")
    )
    for leaders in reversed(levels):
        joined = salted_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _select_nodes_to_contract(
    edges: DataFrame, settled_distance: int, seed: int, hot: HotKeys
) -> DataFrame:
    """Select the nodes that can be contracted in one iteration, with their ``nearest`` origin so far.

    A node qualifies if its distance equals ``settled_distance``, since no path improves by going through it.
    It also qualifies if it has at most two edges, ``one`` and ``two``, and its neighbours are not contracted.
    """
    nodes = edges.groupBy("node").agg(
        F.expr(
            "min(struct(length AS distance, origin)) FILTER (WHERE other IS NULL) AS nearest"
        ),
        F.expr("min(struct(other, length)) FILTER (WHERE other IS NOT NULL) AS one"),
        F.expr("max(struct(other, length)) FILTER (WHERE other IS NOT NULL) AS two"),
        F.expr("count(other) <= 2 AS thin"),
    )
    nodes = nodes.withColumn(
        "final", F.col("nearest.distance").eqNullSafe(settled_distance)
    ).filter("final OR thin")
    incident_edges = salted_join(
        edges, nodes.select("node", "final"), ["node"], "inner", hot
    )
    blocked_nodes = (
        incident_edges.filter(
            f"final OR xxhash64(node, {seed}) < xxhash64(other, {seed})"
        )
        .select("other")
        .distinct()
    )
    return nodes.join(
        blocked_nodes, F.expr("node = other AND NOT final"), "left_anti"
    ).drop("thin")


def _contract_nodes(edges: DataFrame, contracted: DataFrame, hot: HotKeys) -> DataFrame:
    """Remove the ``contracted`` nodes, propagating their origins and adding shortcut edges between their neighbours."""
    propagated = salted_join(
        edges, contracted.filter("nearest IS NOT NULL"), ["node"], "inner", hot
    ).selectExpr(
        "other AS node",
        "bigint(NULL) AS other",
        "nearest.distance + length AS length",
        "nearest.origin",
    )
    bypassed = contracted.filter("NOT final AND one.other != two.other")
    shortcuts = _symmetrize_edges(
        bypassed.selectExpr(
            "one.other AS a", "two.other AS b", "one.length + two.length AS length"
        )
    )
    remaining = union_all(
        [edges, propagated.filter("node IS NOT NULL"), shortcuts], fill=True
    )
    for endpoint in ("node", "other"):
        # Fall back to ``node`` when ``other`` is null, so that null does not become a hot join key.
        keyed = remaining.withColumn("end", F.coalesce(endpoint, "node"))
        remaining = salted_join(
            keyed,
            contracted.selectExpr("node AS end"),
            ["end"],
            "left_anti",
            hot.named("end"),
        )
    shortest = remaining.groupBy("node", "other").agg(
        F.min(F.struct("length", "origin")).alias("shortest")
    )
    return shortest.select("node", "other", "shortest.*")


def _restore_contracted_nodes(contracted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Finalize ``nearest`` for contracted nodes as the minimum of their own value and the paths via their neighbours."""
    for edge in ("one", "two"):
        keyed = contracted.withColumn("end", F.coalesce(f"{edge}.other", "node"))
        candidate = F.expr(
            f"if(beyond IS NULL, NULL, struct(beyond.distance + {edge}.length AS distance, beyond.origin))"
        )
        joined = salted_join(keyed, resolved.toDF("end", "beyond"), ["end"])
        contracted = joined.withColumn("nearest", F.least("nearest", candidate)).drop(
            "beyond"
        )
    return contracted.select("node", "nearest").filter("nearest IS NOT NULL")


def find_nearest_marked_nodes(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Return the nearest ``marked`` node (``origin``) and its ``distance`` for each node that can reach one.

    ``(a, b)`` edges are undirected, a marked node is at distance 0 from itself, and ties go to the smallest origin.

    Each iteration contracts the nodes whose distance is settled and about a third of those with degree at
    most two (Miller and Reif, tree contraction); they are then restored in reverse order. Chains, trees
    and cycles therefore shrink geometrically, regardless of edge direction. Only subgraphs in which every
    node keeps degree three or more are traversed one distance level at a time.
    """
    # A row with a null ``other`` represents the path to the nearest origin found so far.
    origins = marked.selectExpr("node", "0L AS length", "node AS origin")
    weighted_edges = _symmetrize_edges(
        edges.filter("a != b").selectExpr("a", "b", "1L AS length")
    )
    graph = union_all([weighted_edges, origins], fill=True).distinct()
    levels = []
    for seed in count():
        graph = materialize(graph, "routes")
        (settled_distance,) = graph.filter("other IS NULL").agg(F.min("length")).first()
        if settled_distance is None:
            break
        hot = find_hot_keys(graph, ["node"])
        levels.append(
            materialize(
                _select_nodes_to_contract(graph, settled_distance, seed, hot), "leaving"
            )
        )
        graph = _contract_nodes(graph, levels[-1], hot)
    resolved = [
        graph.limit(0).selectExpr(
            "node", "struct(length AS distance, origin) AS nearest"
        )
    ]
    for contracted in reversed(levels):
        resolved.append(
            materialize(
                _restore_contracted_nodes(contracted, union_all(resolved)), "distances"
            )
        )
    return union_all(resolved).select("node", "nearest.*")
