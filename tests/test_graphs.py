import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from lakewarden.operators import graphs, views
from tests.helpers import bag, create_df, table


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each intermediate table that an algorithm materializes."""
    labels, materialize = [], graphs.materialize

    def materialize_spy(df, label):
        labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return labels


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def reference_shortest_distances(source, edges):
    adjacency = defaultdict(list)
    for node, target in edges:
        adjacency[node].append(target)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_connected_components_match_bfs_reference(spark, passes):
    chain_nodes = random.Random(5).sample(range(1000, 1300), 300)
    star_edges = [(2999, leaf) for leaf in range(2000, 2200)]
    edges = [
        *generate_random_edges(5, 300, 220),
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
    ]
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    expected = [
        (node, min(reference_shortest_distances(node, undirected_edges)))
        for node in {a for a, _ in undirected_edges}
    ]
    components_df = graphs.connected_components(
        create_df(spark, edges, "node int, other int")
    )
    assert bag(components_df) == bag(expected)
    assert len(passes) <= 12


def test_dependency_levels_match_recursive_reference(spark, passes):
    ladder_edges = [(n, n - step) for n in range(702, 708) for step in (1, 2)]
    cycle_edges = [(7, 7), (8, 9), (9, 8)]
    edges = [
        *generate_random_edges(6, 120, 100),
        *cycle_edges,
        *pairwise(range(200, 700)),
        *ladder_edges,
    ]
    flagged_nodes = {3, 50, 230}
    reachable = {
        node: set(reference_shortest_distances(node, edges)) for node in range(708)
    }
    cycle_nodes = {node for node, target in edges if node in reachable[target]}

    @cache
    def compute_level(node):
        return 1 + max(
            (compute_level(target) for source, target in edges if source == node),
            default=0,
        )

    expected = [
        (node, compute_level(node), bool(reachable[node] & flagged_nodes))
        for node in reversed(range(708))
        if not reachable[node] & cycle_nodes
    ]
    levels_df = graphs.dependency_levels(
        create_df(
            spark,
            [(node, node in flagged_nodes) for node in reachable],
            "node int, flagged boolean",
        ),
        create_df(spark, edges * 2, "node int, target int"),
    )
    assert levels_df.count() == 708
    assert bag(levels_df.filter("level IS NOT NULL")) == bag(expected)
    assert len(passes) <= 14


def test_resolved_nodes_are_not_rematerialized(spark, monkeypatch):
    materialized_dfs = []
    materialize = graphs.materialize

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    ladder_edges = [(n, n - step) for n in range(2, 5) for step in (1, 2)]
    nodes_df = spark.range(1000).selectExpr("int(id) AS node", "false AS flagged")
    levels_df = graphs.dependency_levels(
        nodes_df, create_df(spark, ladder_edges, "node int, target int")
    )
    assert bag(levels_df.select("level")) == bag([(1,)] * 997 + [(2,), (3,), (4,)])
    assert len(materialized_dfs) > 2 and all(
        df.count() < 12 for df in materialized_dfs[1:]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [*pairwise(range(300)), (299, 250), (3, 40), (2, 2)],
        generate_random_edges(7, 60, 150),
        [],
    ],
    ids=["long chain", "dense", "no edges"],
)
def test_shortest_distances_match_bfs_reference(spark, passes, edges):
    sources = [0, 2, 2, 45]
    expected = [
        (source, node, distance)
        for source in set(sources)
        for node, distance in reference_shortest_distances(source, edges).items()
        if distance
    ]
    distances_df = graphs.shortest_distances(
        create_df(spark, [(source,) for source in sources], "source int"),
        create_df(spark, edges, "node int, target int"),
    )
    assert bag(distances_df) == bag(expected)
    assert passes.count("reached") <= 12


def test_views_are_ordered_by_sql_dependencies(spark):
    def make_view(name, *dependencies, db="db"):
        view_sql = "SELECT 1 -- FROM %%DATABASE%%.ghost\n"
        view_sql += " ".join(
            f"%%DATABASE%%.{dependency}" for dependency in dependencies
        )
        return {"db_name": db, "table_name": name, "view_sql": view_sql}

    declared_tables = [
        {"db_name": "db", "table_name": "t"},
        make_view("constant"),
        make_view("a", "t", "deployed"),
        make_view("b", "`a`", "a", "t"),
        make_view("b", "`a`", "a", "t"),
        make_view("lost", "T"),
        make_view("above_lost", "lost", "b"),
        make_view("loop", "loop", "missing"),
        make_view("above_loop", "loop", "b"),
        make_view("elsewhere", "t", db="other"),
    ]
    declared_tables = table(spark, "declared_tables", declared_tables)
    catalog_df = table(
        spark, "catalog_tables", [{"db_name": "db", "table_name": "deployed"}]
    )
    assert bag(
        views.view_deploy_order(declared_tables, catalog_df).drop("db_name")
    ) == bag(
        [
            ("constant", "ready", 1),
            ("a", "ready", 1),
            ("b", "ready", 2),
            *((name, "broken", None) for name in ("lost", "above_lost", "elsewhere")),
            *((name, "cycle", None) for name in ("loop", "above_loop")),
        ]
    )
    dependents_df = views.find_dependent_views(
        declared_tables.filter("table_name = 't'"), declared_tables
    )
    expected = [("a", 1), ("b", 1), ("above_lost", 2), ("above_loop", 2)]
    assert bag(dependents_df.select("view_name", "distance")) == bag(expected)
