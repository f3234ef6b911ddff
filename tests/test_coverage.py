"""Tests for column coverage on synthetic lakes: edge-case rows and shuffle size."""

import random
from collections import defaultdict

from lakewarden.frames import union_all
from lakewarden.operators import coverage, grants
from tests.helpers import (
    bag,
    create_df,
    get_physical_plan,
    make_permission_record,
    get_shuffle_bytes,
    table,
    make_tag_terms,
)

TABLES_SCHEMA = "db_name string, table_name string, columns array<string>"
WIDE_COLUMN_NAMES = [f"column_{number:040d}" for number in range(200)]


def create_governed_tables(spark, tables, assignments=(), filters=()):
    """Build a governed catalog from the tables, tag assignments and filters of one database."""
    tables, assignments, filters = (
        [("db", *row) for row in rows] for rows in (tables, assignments, filters)
    )
    return coverage.GovernedCatalog(
        create_df(spark, tables, TABLES_SCHEMA),
        table(spark, "tag_assignments", assignments),
        table(spark, "cell_filters", filters),
    )


def create_grants_df(spark, grant_pairs):
    records = [
        make_permission_record(principal, **resource)
        for principal, resource in grant_pairs
    ]
    return grants.explode_permissions(table(spark, "permission_records", records))


def create_grant_changes_df(spark, unchanged=(), added=(), removed=()):
    change_groups = [
        (unchanged, True, True),
        (added, False, True),
        (removed, True, False),
    ]
    return union_all(
        create_grants_df(spark, grant_pairs).selectExpr(
            "*", f"{before} AS held_before", f"{after} AS held"
        )
        for grant_pairs, before, after in change_groups
    )


def columns_resource(table_name, *column_names):
    return {
        "table_with_columns": {
            "database_name": "db",
            "name": table_name,
            "column_names": column_names,
        }
    }


def filter_resource(table_name, filter_name):
    return {
        "data_cells_filter": {
            "database_name": "db",
            "table_name": table_name,
            "name": filter_name,
        }
    }


def tag_policy_resource(*values):
    return {
        "lf_tag_policy": {
            "resource_type": "TABLE",
            "expression": make_tag_terms(k=values),
        }
    }


def create_edge_case_lake(spark):
    tables = [("t", ["a", "b", None]), ("bare", []), (None, ["a"]), ("own", ["a"])]
    tables += [("twice", ["a"]), ("twice", ["a"]), ("twice", ["a", "b"])]
    assignments = [
        (name, None, "k", "x") for name in ("t", "bare", None, "own", "twice", "gone")
    ]
    assignments += [
        ("t", "b", "k", None),
        ("own", "a", "k", "y"),
        ("own", "gone", "k", "x"),
    ]
    filters = [("t", "no_text", None, ["a"]), ("t", "no_list", "1", None)]
    filters += [
        ("t", "nameless", "2", ["a", "b"]),
        ("t", "nothing", "3", ["b", None, "a"]),
    ] * 2
    return create_governed_tables(spark, tables, assignments, filters)


EDGE_CASE_GRANTS = [
    *[
        ("tags", tag_policy_resource("x", None)),
        ("tags", tag_policy_resource()),
        (None, columns_resource("t", "a")),
    ]
    * 2,
    *(("tables", columns_resource(name)) for name in ("twice", "bare", "gone", None)),
    *(("columns", columns_resource(name, "b", "b", "gone")) for name in ("t", "own")),
    *(
        ("filters", filter_resource("t", name))
        for name in ("no_text", "no_list", "nameless", "nothing")
    ),
    *(("stale", filter_resource("t", name)) for name in ("gone", None)),
]


def create_random_lake(spark):
    """Return a random catalog and grants, each with the (table, predicate, column) set it covers."""
    rng = random.Random(5)
    table_names = "tuvw"
    columns = "abcde"
    tag_values = {
        (name, column): rng.choice("xyz")
        for name in table_names
        for column in [None, *rng.sample(columns + "?", 2)]
    }
    filters = [
        (name, str(number), rng.choice("pq"), rng.sample(columns + "?", number))
        for name in table_names
        for number in range(1, 7)
    ]
    candidates = [
        (
            filter_resource(name, filter_name),
            {(name, predicate, c) for c in columns if c not in excluded},
        )
        for name, filter_name, predicate, excluded in filters
    ]
    for name in table_names:
        for selected in (rng.sample(columns + "?", size) for size in range(4)):
            covered = {
                (name, None, c) for c in columns if c in selected or not selected
            }
            candidates.append((columns_resource(name, *selected), covered))
    for value in "xyz":
        table_columns = ((name, c) for name in table_names for c in columns)
        covered = {
            (n, None, c)
            for n, c in table_columns
            if tag_values.get((n, c), tag_values[n, None]) == value
        }
        candidates.append((tag_policy_resource(value), covered))
    assignments = [(*target, "k", value) for target, value in tag_values.items()]
    catalog = create_governed_tables(
        spark, [(name, list(columns)) for name in table_names], assignments, filters
    )
    return catalog, [
        (str(n), *candidate)
        for n in range(60)
        for candidate in rng.sample(candidates, 12)
    ]


def create_wide_lake(spark):
    """Return a catalog with one wide table, and 100 grants per resource type on nearly all columns."""
    assignments = [("t", None, "k", "x"), ("t", WIDE_COLUMN_NAMES[0], "k", "y")]
    catalog = create_governed_tables(
        spark,
        [("t", WIDE_COLUMN_NAMES)],
        assignments,
        [("t", "f", "true", WIDE_COLUMN_NAMES[:1])],
    )
    resources = [
        columns_resource("t"),
        filter_resource("t", "f"),
        tag_policy_resource("x"),
    ]
    return catalog, [
        (str(number), resource) for number, resource in enumerate(resources * 100)
    ]


def test_access_matches_union_of_per_grant_coverage(spark):
    catalog, random_grants = create_random_lake(spark)
    expected = defaultdict(set)
    for principal, _, covered in random_grants:
        for table_name, predicate, column in covered:
            expected[principal, "db", table_name, predicate].add(column)
    access_df = coverage.resolve_access_by_predicate(
        create_grants_df(spark, (grant[:2] for grant in random_grants)), catalog
    )
    assert bag(access_df) == bag(
        (*key, ",".join(sorted(columns))) for key, columns in expected.items()
    )


def test_access_handles_null_duplicate_and_empty_rows(spark):
    access_df = coverage.resolve_access_by_predicate(
        create_grants_df(spark, EDGE_CASE_GRANTS), create_edge_case_lake(spark)
    )
    assert bag(access_df.drop("db_name")) == bag(
        [
            ("tags", "t", None, "a"),
            ("tags", "twice", None, "a,b"),
            (None, "t", None, "a"),
            ("tables", "twice", None, "a,b"),
            ("columns", "t", None, "b"),
            ("filters", "t", None, "b"),
            ("filters", "t", "2", ""),
        ]
    )


def test_access_does_not_shuffle_column_list_per_principal(spark):
    catalog, grant_pairs = create_wide_lake(spark)
    access_df = coverage.resolve_access_by_predicate(
        create_grants_df(spark, grant_pairs), catalog
    )
    assert len(access_df.collect()) == len(grant_pairs)
    assert (
        sum(get_shuffle_bytes(access_df))
        < len(grant_pairs) * len("".join(WIDE_COLUMN_NAMES)) / 5
    )


def test_access_changes_match_column_set_difference(spark):
    catalog, random_grants = create_random_lake(spark)
    unchanged, added, removed = groups = [random_grants[start::3] for start in range(3)]
    column_sets = defaultdict(lambda: (set(), set()))
    for index, active_grants in enumerate([unchanged + removed, unchanged + added]):
        for principal, _, covered in active_grants:
            for table_name, _, column in covered:
                column_sets[principal, "db", table_name][index].add(column)
    grant_changes_df = create_grant_changes_df(
        spark, *([grant[:2] for grant in group] for group in groups)
    )
    assert bag(coverage.compute_access_changes(grant_changes_df, catalog)) == bag(
        (*key, len(before), len(after), len(after - before), len(before - after))
        for key, (before, after) in column_sets.items()
        if before != after
    )


def test_access_changes_handle_null_duplicate_and_empty_rows(spark):
    unchanged = [
        (None, columns_resource("t")),
        ("columns", columns_resource("t")),
        ("tables", tag_policy_resource("y")),
    ]
    changes_df = coverage.compute_access_changes(
        create_grant_changes_df(spark, unchanged, EDGE_CASE_GRANTS),
        create_edge_case_lake(spark),
    )
    assert bag(changes_df.drop("db_name")) == bag(
        [
            ("tags", "t", 0, 2, 2, 0),
            ("tags", "twice", 0, 2, 2, 0),
            (None, "t", 0, 1, 1, 0),
            ("tables", "twice", 0, 2, 2, 0),
            ("filters", "t", 0, 2, 2, 0),
        ]
    )
    assert not bag(
        coverage.compute_access_changes(
            create_grant_changes_df(spark, EDGE_CASE_GRANTS),
            create_edge_case_lake(spark),
        )
    )


def test_access_changes_do_not_reaggregate_tags_or_shuffle_column_list_per_principal(
    spark,
):
    catalog, grant_pairs = create_wide_lake(spark)
    unchanged = [(principal, tag_policy_resource("y")) for principal, _ in grant_pairs]
    changes_df = coverage.compute_access_changes(
        create_grant_changes_df(spark, unchanged, grant_pairs), catalog
    )
    assert "map_from_entries" not in get_physical_plan(changes_df)
    assert len(changes_df.collect()) == len(grant_pairs)
    assert (
        sum(get_shuffle_bytes(changes_df))
        < len(grant_pairs) * len("".join(WIDE_COLUMN_NAMES)) / 5
    )
