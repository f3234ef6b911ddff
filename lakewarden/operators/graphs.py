"""Iterative graph algorithms: connected components, dependency levels and shortest distances.

None has a depth limit, and each halves long chains per iteration. Every iteration is materialized
to shared storage, so lineage stays short and a lost executor costs at most one iteration.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakewarden.frames import (
    materialize,
    run_concurrently,
    salted_join,
    hint_shuffle_join,
    prepare_for_skew_join,
    union_all,
)

SHORTCUTS_PER_EDGE = 8
MAX_SHORTCUT_DEGREE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge (``node``, ``other``) with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, and
    a node's neighbours are never collected in one place.
    """
    canonical_edge = ("greatest(node, other) AS node", "least(node, other) AS other")
    edges = materialize(
        edges.filter("node <> other").selectExpr(*canonical_edge).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    roots = edges.selectExpr("other AS node", "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def dependency_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's topological level, given edges from ``node`` to a ``target`` in ``nodes``.

    ``level`` is 1 for a node without dependencies and otherwise one more than their maximum level;
    it is null if dependencies lead into a cycle. ``flagged`` propagates to all dependent nodes.

    The state has one row per node with its partial result, and one per open (unresolved) edge,
    whose ``level`` is its length. An edge is resolved when its target has no open edges left, and
    skips over a target that has exactly one (pointer jumping). Edges still open when an iteration
    resolves none lead into a cycle. A node with no incident open edges is final, and is not
    carried into later iterations.
    """
    initial_dfs = [
        nodes.selectExpr("node", "1L AS level", "flagged"),
        edges.selectExpr("node", "target", "1L AS level", "false AS flagged"),
    ]
    state = _merge_levels(initial_dfs)
    open_edge_count = None
    node_snapshots = []
    while (remaining := state.filter("target IS NOT NULL").count()) not in (
        0,
        open_edge_count,
    ):
        open_edge_count = remaining
        targets = _summarize_levels(state).selectExpr(
            "node AS target", "struct(*) AS reached"
        )
        update_expr = """stack(3,
            true, NULL, try_add(level, reached.level), reached.flagged,
            reached.open = 1, reached.next, try_add(level, reached.step), false,
            reached.open > 1, target, level, false
        ) AS (applies, target, level, flagged)"""
        updates = state.join(prepare_for_skew_join(targets), "target").selectExpr(
            "node", update_expr
        )
        endpoints = state.filter("target IS NOT NULL").selectExpr(
            "stack(2, node, target) AS node"
        )
        node_snapshots.append(state.filter("target IS NULL"))
        active_nodes = node_snapshots[-1].join(
            endpoints.distinct(), "node", "left_semi"
        )
        state = _merge_levels([active_nodes, updates.filter("applies")])
    level_expr = "IF(open = 0, level, NULL) AS level"
    return _summarize_levels(union_all([*node_snapshots, state])).selectExpr(
        "node", level_expr, "flagged"
    )


def shortest_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count from each ``source`` to every other reachable ``node``.

    Edges run from ``node`` to ``target``. Each iteration expands from the distances that the
    previous one improved. It may also use shortcuts spanning 2, 4, 8... edges, which only speed up
    convergence and so can be skipped where there would be too many.
    """
    hops = materialize(
        edges.selectExpr("node", "target", "1 AS span").distinct(), "hops"
    )
    shortcuts = _generate_shortcuts(hops)
    initial = sources.selectExpr(
        "source", "source AS node", "0 AS distance", "true AS improved"
    )
    distances = materialize(initial.distinct(), "reached")
    while not distances.filter("improved").isEmpty():
        relax_step = partial(materialize, _relax_distances(distances, hops), "reached")
        distances, new_shortcuts = run_concurrently(
            hops.sparkSession, [relax_step, partial(next, shortcuts, None)]
        )
        if new_shortcuts is not None:
            hops = hops.unionByName(new_shortcuts)
    return distances.filter("distance > 0").drop("improved")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(prepare_for_skew_join(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _add_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, least) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    relink_exprs = ("IF(other = least, node, other) AS node", "least AS other")
    return _add_min_neighbour(edges).selectExpr(*relink_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_intermediate = expr("bool_or(other < node) AND count(*) > 1").alias("midway")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_intermediate)
        .filter("midway")
        .isEmpty()
    )


def _merge_levels(dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = (F.max(name).alias(name) for name in ("level", "flagged"))
    return materialize(
        union_all(dfs).groupBy("node", "target").agg(*agg_exprs), "levels"
    )


def _summarize_levels(state: DataFrame) -> DataFrame:
    return state.groupBy("node").agg(
        expr("max(level) FILTER (WHERE target IS NULL) AS level"),
        F.max("flagged").alias("flagged"),
        count("target").alias("open"),
        F.max("target").alias("next"),
        expr("max(level) FILTER (WHERE target IS NOT NULL) AS step"),
    )


def _relax_distances(distances: DataFrame, hops: DataFrame) -> DataFrame:
    frontier_edges = salted_join(
        distances.filter("improved"), hops, "node", by="source"
    )
    candidates = frontier_edges.selectExpr(
        "source", "target AS node", "distance + span AS offered"
    )
    return (
        union_all([distances, candidates])
        .groupBy("source", "node")
        .agg(
            expr("least(min(distance), min(offered))").alias("distance"),
            expr("NOT least(min(distance), min(offered)) <=> min(distance)").alias(
                "improved"
            ),
        )
    )


def _generate_shortcuts(hops: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges, doubling the span each time, until there are none or too many."""
    max_shortcuts = SHORTCUTS_PER_EDGE * hops.count()
    while (
        0 < (hops := materialize(_double_hops(hops), "hops")).count() <= max_shortcuts
    ):
        yield hops


def _double_hops(hops: DataFrame) -> DataFrame:
    """Combine pairs of consecutive hops, skipping hub nodes to avoid a many-to-many join blowup."""
    low_degree_nodes = (
        hops.selectExpr("stack(2, node, true, target, false) AS (target, leaves)")
        .groupBy("target")
        .agg(expr("least(count_if(leaves), count_if(NOT leaves))").alias("width"))
        .filter(f"width BETWEEN 1 AND {MAX_SHORTCUT_DEGREE}")
    )
    next_hops = hops.selectExpr("node AS target", "target AS beyond")
    return (
        hops.join(
            hint_shuffle_join(prepare_for_skew_join(low_degree_nodes)),
            "target",
            "left_semi",
        )
        .join(hint_shuffle_join(next_hops), "target")
        .selectExpr("node", "beyond AS target", "2 * span AS span")
        .distinct()
    )
