import json
import random

from lakewarden.operators import requests, tags
from lakewarden.plans import policy
from tests.helpers import (
    bag,
    create_df,
    run_job,
    make_sheet_rows,
    get_shuffle_bytes,
    get_shuffle_row_counts,
    create_test_lake,
    table,
    make_tag_terms,
)

TERMS_SCHEMA = "n int, terms array<struct<tag_key: string, tag_values: array<string>>>"
TABLES_SCHEMA = "db_name string, table_name string, columns array<string>"


def collect_tag_matches(spark, expressions, tag_sets):
    """Return a DataFrame pairing each expression's index with the index of each matching tag set."""
    rows = [
        ("db", str(n), None, *tag)
        for n, tag_set in enumerate(tag_sets)
        for tag in tag_set.items()
    ]
    return tags.match_expressions(
        create_df(spark, enumerate(expressions), TERMS_SCHEMA),
        create_df(spark, enumerate(tag_sets), "m int, tags map<string, string>"),
        table(spark, "tag_assignments", rows),
    )


def merge_sheet_lines(spark, existing_rows, lines):
    """Merge sheet lines into the existing assignments, with tag k allowing values x and y."""
    return tags.merge_tag_assignments(
        table(spark, "tag_assignments", existing_rows),
        requests.parse_requests(table(spark, "sheet_lines", lines)),
        create_df(spark, [("k", "x"), ("k", "y")], "tag_key string, tag_value string"),
    )


def test_merge_matches_applying_requests_sequentially(spark, tmp_path):
    rng = random.Random(11)
    targets = [(str(name), column) for name in range(25) for column in (None, "a", "b")]
    state = {target: (rng.choice("xyz"), None) for target in targets[::2]}
    existing_rows = [
        ("db", *target, "k", value) for target, (value, _) in state.items()
    ]
    lines = make_sheet_rows(0, "create_tags", 'k|["z"]', 'k|["x","y"]', 'gone|["x"]')
    lines += make_sheet_rows(1, "delete_tags", "gone")
    for sheet_id in range(2, 200):
        script, name = rng.choice(["add_tags", "remove_tags"]), str(rng.randrange(25))
        values, columns = rng.sample("xyz", rng.randrange(3)), rng.choices("ab", k=2)
        target_type = rng.choice(["table", "columns"])
        line = f"db|{target_type}|{name}|k|{json.dumps(values)}|{json.dumps(columns)}"
        lines += make_sheet_rows(sheet_id, script, line)
        for target in (
            [(name, None)]
            if target_type == "table"
            else [(name, column) for column in columns]
        ):
            if script == "add_tags" and values:
                state[target] = (values[0], lines[-1]["seq"])
            elif script == "remove_tags" and state.get(target, [None])[0] in values:
                del state[target]
    existing_rows.append(("db", "0", None, "gone", "x"))
    lake = create_test_lake(
        spark, tmp_path, sheet_lines=lines[::-1], tag_assignments=existing_rows
    )
    expected = bag(
        ("db", *target, "k", *tag) for target, tag in state.items() if tag[0] != "z"
    )
    for _ in range(2):
        assert bag(run_job(policy.merge_tag_assignments, lake)) == expected


def test_merge_handles_null_duplicate_and_conflicting_assignments(spark):
    values_by_table = {
        "twice": "xx",
        "both": "xy",
        "cleared": "xy",
        "again": "x",
        "null": [None],
        None: "x",
    }
    existing_rows = [
        ("db", name, None, "k", value)
        for name, values in values_by_table.items()
        for value in values
    ]
    lines = (
        make_sheet_rows(
            1, "remove_tags", 'db|table|cleared|k|["x"]', 'db|table|again|k|["x","x"]'
        )
        * 2
    )
    lines += make_sheet_rows(
        2, "add_tags", 'db|table|again|k|["x"]', "db|table|twice|k|[]", None
    )
    assert bag(
        merge_sheet_lines(spark, existing_rows, lines).select(
            "table_name", "tag_value", "seq"
        )
    ) == bag(
        [
            ("twice", "x", None),
            ("both", "y", None),
            ("again", "x", 2002),
            (None, "x", None),
        ]
    )


def test_existing_assignments_are_shuffled_once_by_target_and_once_by_tag(spark):
    existing_rows = [("db", str(i), None, "k", "xy"[i % 2]) for i in range(300)]
    merged_df = merge_sheet_lines(
        spark,
        existing_rows,
        make_sheet_rows(1, "add_tags", *['db|table|0|k|["y"]'] * 900),
    )
    assert len(merged_df.collect()) == len(existing_rows)
    large_shuffles = [
        count
        for count in get_shuffle_row_counts(merged_df)
        if count >= len(existing_rows)
    ]
    assert len(large_shuffles) == 2 and max(large_shuffles) < 900


def test_column_inherits_table_tag_unless_overridden(spark):
    tables_df = create_df(
        spark,
        [("db", "t", ["a", "b"]), ("db", "bare", ["a"]), ("db", "v", [])],
        TABLES_SCHEMA,
    )
    assignments = [
        ("db", "t", None, "k", "table"),
        ("db", "t", "a", "k", "own"),
        ("db", "t", "A", "k", "no such column"),
        ("db", "v", None, "k", "view"),
        ("db", "gone", None, "k", "no such table"),
    ]
    effective_tags_df = tags.resolve_effective_tags(
        tables_df, table(spark, "tag_assignments", assignments)
    )
    assert bag(
        effective_tags_df.select("table_name", "column_name", "tag_value", "inherited")
    ) == bag(
        [
            ("t", None, "table", False),
            ("t", "a", "own", False),
            ("t", "b", "table", True),
            ("v", None, "view", False),
        ]
    )


def test_expression_matching_agrees_with_brute_force(spark):
    rng = random.Random(12)
    table_names = [str(i) for i in range(40)]
    tags_by_target = {
        (name, column): {
            key: rng.choice("123") for key in "pqrs" if rng.random() < probability
        }
        for name in table_names
        for column, probability in (
            (None, 0.7),
            ("a", 0.3),
            ("b", 0.1),
            ("c", 0),
            ("gone", 0.5),
        )
    }
    expressions = [
        [
            {"tag_key": rng.choice("pqrsz"), "tag_values": rng.choices("1239", k=size)}
            for size in rng.choices(range(5), k=rng.randint(1, 3))
        ]
        for _ in range(150)
    ] * 2
    expected = [
        (n, name, column)
        for n, expression in enumerate(expressions)
        for name in table_names
        for column in "abc"
        for effective_tags in [
            tags_by_target[name, None] | tags_by_target[name, column]
        ]
        if all(
            effective_tags.get(term["tag_key"]) in term["tag_values"]
            for term in expression
        )
    ]
    rows = [
        ("db", *target, *tag)
        for target, tag_set in tags_by_target.items()
        for tag in tag_set.items()
    ]
    assignments_df = table(spark, "tag_assignments", rows)
    tables_df = create_df(
        spark, [("db", name, list("abc")) for name in table_names], TABLES_SCHEMA
    )
    column_groups_df = tags.group_columns_by_tags(tables_df, assignments_df)
    expressions_df = create_df(spark, enumerate(expressions), TERMS_SCHEMA)
    matches_df = tags.match_expressions(
        expressions_df, column_groups_df, assignments_df
    )
    assert expected
    assert bag(matches_df.selectExpr("n", "table_name", "explode(columns)")) == bag(
        expected
    )


def test_matching_handles_null_duplicate_and_empty_terms(spark):
    null_terms = [
        None,
        {"tag_key": None, "tag_values": ["x"]},
        {"tag_key": "k", "tag_values": None},
    ]
    matching = [
        make_tag_terms(k=["x", None]),
        make_tag_terms(k="xx") * 2,
        make_tag_terms(k="xy"),
        make_tag_terms(k=["x, y"]),
    ]
    non_matching = [
        None,
        [],
        make_tag_terms(k=[]),
        make_tag_terms(k=[None]),
        *([*make_tag_terms(k="x"), term] for term in null_terms),
    ]
    tag_sets = [{"k": "x"}, {"k": "x", "j": None}, {"k": "x, y"}, {"k": None}, {}]
    expected = [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (3, 2)]
    assert bag(collect_tag_matches(spark, matching + non_matching, tag_sets)) == bag(
        expected
    )
    assert not bag(collect_tag_matches(spark, [], tag_sets)) and not bag(
        collect_tag_matches(spark, matching, [])
    )


def test_common_tag_is_used_as_shuffle_key_only_when_an_expression_requires_it(spark):
    tag_sets = [{**dict.fromkeys("abcdef", "x"), "team": str(n)} for n in range(200)]
    matches_df = collect_tag_matches(
        spark, [make_tag_terms(a="x"), make_tag_terms(b="x", team=["7"])], tag_sets
    )
    assert bag(matches_df) == bag([*((0, n) for n in range(200)), (1, 7)])
    assert max(get_shuffle_row_counts(matches_df)) <= 2 * len(tag_sets)


def test_expression_is_not_shuffled_once_per_match(spark):
    long_value = "y" * 5000
    tag_sets = [{"k": "x"}] * 500
    matches_df = collect_tag_matches(
        spark, [make_tag_terms(k=["x", long_value])], tag_sets
    )
    assert len(matches_df.collect()) == len(tag_sets)
    assert sum(get_shuffle_bytes(matches_df)) < len(tag_sets) * len(long_value) / 5
