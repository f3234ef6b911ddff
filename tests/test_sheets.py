import json
import random

import pytest

from lakewarden.plans import policy
from lakewarden.session import session_settings
from lakewarden.sources.sheets import decode_cells, read_sheet_files
from tests.helpers import (
    bag,
    get_physical_plan,
    run_job,
    make_sheet_rows,
    create_test_lake,
    table,
    write_file,
)

ROLES = [("app-dev", "APP"), ("admin-{env}", "ADMIN")]


def test_json_cell_decoding_matches_strict_parser(spark):
    rng = random.Random(8)
    tokens = [
        "[",
        "]",
        '"a"',
        '"',
        ",",
        " ",
        "1",
        "null",
        "\\",
        '\\"',
        "\\u00e9",
        "'b'",
        "\t",
        "|",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2000)]
    texts += [f"[{text}]" for text in texts] + [f'["{text}"]' for text in texts]
    texts.append(json.dumps(['x"' * 9000] + ["y"] * 9000))

    def decode_string_array(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        is_string_array = isinstance(value, list) and all(
            isinstance(item, str) for item in value
        )
        return ",".join(value) if is_string_array else None

    lines_df = table(
        spark,
        "sheet_lines",
        make_sheet_rows(1, "create_tags", *(f"k|{text}" for text in texts)),
    )
    cells_df = (
        decode_cells(lines_df)
        .filter("cell_name = 'VALUES'")
        .select("cell_text", "decoded")
    )
    assert bag(cells_df) == bag((text, decode_string_array(text)) for text in texts)


def test_cells_are_split_without_quote_handling_or_trimming(spark):
    lines = ["# skipped", ' #f|db|t|"a \\"b\\""|[]|note', 'f|db|t|"a || b"|[]', ""]
    cells_df = decode_cells(
        table(spark, "sheet_lines", make_sheet_rows(0, "create_filters", *lines))
    )
    cells = {
        (row.seq, row.cell_name): (row.cell_text, row.decoded)
        for row in cells_df.collect()
    }
    assert len(cells) == 15
    assert cells[3, "FILTER"] == (" #f", " #f")
    assert cells[3, "EXPRESSION"][1] == 'a "b"'
    assert cells[3, "EXCLUDED"] == ("[]|note", None)
    assert cells[4, "EXPRESSION"] == ('"a ', None)
    assert cells[5, "TABLE"] == ("", "")


def test_validation_reports_status_per_sheet_and_records_errors(spark, tmp_path):
    lines = [
        *make_sheet_rows(1, "grant_location", 'app-{env}|lake://x|["A"]|[]'),
        *make_sheet_rows(
            2,
            "grant_location",
            "#",
            "App-dev|x|[]|[]",
            "nobody||[]|[]",
            "app-dev|x|[]|[]",
        ),
        *make_sheet_rows(3, "grant_management", "prod|broken"),
        *make_sheet_rows(
            4, "grant_management", "prod|broken", 'dev|admin-{env}|k|["v"]|["A"]|[]'
        ),
        *make_sheet_rows(
            5, "add_tags", 'db|table|t|k|["v"]', 'db|database|t|k|["v"]|[]'
        ),
        *make_sheet_rows(6, "delete_tags"),
    ]
    lake = create_test_lake(spark, tmp_path, sheet_lines=lines, lake_roles=ROLES)
    assert bag(run_job(policy.validate_policy_sheets, lake).drop("script")) == bag(
        [
            (1, 1, 0, 0, None, "accepted"),
            (2, 3, 1, 1, 3, "rejected"),
            (3, 0, 0, 0, None, "empty"),
            (4, 1, 0, 0, None, "accepted"),
            (5, 2, 1, 0, 3, "rejected"),
            (6, 0, 0, 0, None, "empty"),
        ]
    )
    assert bag(
        lake.published("sheet_errors").select("sheet_id", "problem", "at_fault")
    ) == bag(
        [
            (2, "unknown_role", "App-dev"),
            (2, "malformed", "LOCATION"),
            (3, "no_row_for_environment", None),
            (5, "malformed", "TYPE"),
        ]
    )


def test_only_first_env_placeholder_is_substituted(spark, tmp_path):
    lines = make_sheet_rows(
        1, "grant_location", "app-{env}|é/{env}/{env}", "{env}{env}"
    )
    lake = create_test_lake(spark, tmp_path, sheet_lines=lines, lake_roles=ROLES)
    resolved_df = run_job(policy.resolve_principals, lake).drop("seq", "script")
    assert bag(resolved_df) == bag(
        [("app-dev", "APP", "é/dev/{env}"), ("dev{env}", None, "")]
    )
    assert bag(lake.published("unknown_roles").select("role_name")) == bag(
        [("dev{env}",)]
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in ("a", "b"):
        write_file(tmp_path / name, *(f"{name}{line_no}" for line_no in range(1, 501)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = (
            read_sheet_files(spark, tmp_path, "delete_tags", "dev")
            .orderBy("seq")
            .collect()
        )
    expected = [
        (n, line_no, f"{name}{line_no}")
        for n, name in enumerate("ab", 1)
        for line_no in range(1, 501)
    ]
    assert [(line.sheet_id, line.line_no, line.line) for line in lines] == expected


def test_sheet_files_are_submitted_and_applied_in_order(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path, lake_roles=ROLES, cell_filters=[])

    def submit(script, *files):
        sheet_dir = tmp_path / f"sheets-{len(list(tmp_path.iterdir()))}"
        for i, lines in enumerate(files):
            write_file(sheet_dir / f"{i}.csv", "HEADER", *lines)
        return run_job(
            policy.submit_sheets, lake, path=sheet_dir, script=script, env="dev"
        )

    first_sheet = ['a|["1"]', 'b|["2"]', 'c|["3"]']
    status_df = submit("create_tags", first_sheet, ['a|["4","4"]'], ["d|broken"])
    assert bag(status_df.select("status")) == bag(
        [("accepted",), ("accepted",), ("rejected",)]
    )
    run_job(policy.merge_tag_definitions, lake)
    submit("delete_tags", ["b", "unknown"])
    assert bag(run_job(policy.merge_tag_definitions, lake).drop("seq")) == bag(
        [("a", "4"), ("c", "3")]
    )

    submit("create_filters", ["# first", 'f|db|t|"old"|[]'])
    run_job(policy.merge_cell_filters, lake)
    submit("create_filters", ['f|db|t|"new"|["y","x","y"]'])
    merged_df = run_job(policy.merge_cell_filters, lake).drop("seq")
    assert bag(merged_df) == bag([("db", "t", "f", "new", "x,y")])

    with pytest.raises(ValueError, match="unknown script"):
        submit("drop_everything", [])


def test_submitted_sheet_is_appended_and_preserves_tag_definitions(spark, tmp_path):
    lake = create_test_lake(
        spark,
        tmp_path,
        lake_roles=ROLES,
        sheet_lines=make_sheet_rows(7, "create_tags", 'zone|["raw","typed"]'),
        tag_assignments=[("db", name, None, "zone", "raw") for name in "ab"],
    )
    write_file(tmp_path / "tags.csv", "HEADER", 'db|table|c|zone|["typed"]')
    options = {"path": tmp_path / "tags.csv", "script": "add_tags", "env": "dev"}
    status_df = run_job(policy.submit_sheets, lake, **options).select(
        "sheet_id", "status"
    )
    assert bag(status_df) == bag([(8, "accepted")])
    merged_df = run_job(policy.merge_tag_assignments, lake).select(
        "table_name", "tag_value", "seq"
    )
    assert bag(merged_df) == bag(
        [("a", "raw", None), ("b", "raw", None), ("c", "typed", 7004)]
    )


@pytest.fixture
def location_requests(spark, tmp_path):
    roles = [*ROLES, ("app-dev", "TWIN"), ("nobody", None), (None, "NAMELESS")]
    valid_line, unknown_role_line = (
        f'{role}|lake://a|["ALL"]|[]' for role in ("app-{env}", "nobody")
    )
    lines = make_sheet_rows(
        1, "grant_location", valid_line, None
    ) * 2 + make_sheet_rows(2, "grant_location", valid_line, unknown_role_line)
    lines += make_sheet_rows(3, "grant_location", valid_line, "") + make_sheet_rows(
        4, "grant_location"
    )
    lake = create_test_lake(spark, tmp_path, sheet_lines=lines, lake_roles=roles)
    return policy.load_valid_requests(lake, "grant_location")


def test_role_lookup_is_not_repeated_after_validation(location_requests):
    assert "hashpartitioning(role_name" not in get_physical_plan(location_requests)


def test_requests_handle_null_duplicate_and_empty_lines_and_roles(location_requests):
    actual_df = location_requests.selectExpr("seq", "principal", "cells['LOCATION']")
    assert bag(actual_df) == bag(
        [(1002, "APP", "lake://a"), (1002, "TWIN", "lake://a")] * 2
    )
