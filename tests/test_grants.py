import json
import random
from pathlib import Path

import pytest

from lakewarden import Lake
from lakewarden.operators import grants
from lakewarden.plans import audit, policy
from lakewarden.schemas import SHEET_LINES
from lakewarden.sources import versioned
from lakewarden.sources.permission_snapshot import read_permission_snapshot
from lakewarden.streaming.grants import (
    QUARANTINE_TABLE,
    follow_requests,
    stream_grant_requests,
)
from lakewarden.streaming.runner import read_table_stream
from tests.helpers import (
    bag,
    make_permission_record,
    run_job,
    make_sheet_rows,
    create_test_lake,
    table,
    make_tag_terms,
)

ROLES = [("r", "R")]
PERMISSIONS = ["SELECT", "ALTER"]


def generate_grant_history(seed):
    """Return permission records for 40 filters, shuffled requests and the grants after an in-order replay."""
    rng = random.Random(seed)

    def sample_permissions():
        return rng.sample(PERMISSIONS, rng.randrange(3))

    grant_state, records, lines = {}, [], []
    for name in map(str, range(40)):
        permissions, options = sample_permissions(), sample_permissions()
        filter_ref = {"database_name": "db", "table_name": "t", "name": name}
        records += [
            make_permission_record(
                "R", permissions, options, data_cells_filter=filter_ref
            )
        ] * 2
        grant_state |= {
            (name, permission): permission in options for permission in permissions
        }
    for sheet_id in range(-50, 150):
        action, name = rng.choice(["grant", "revoke"]), str(rng.randrange(45))
        permissions, options = sample_permissions(), sample_permissions()
        line = f"r|{name}|db|t|{json.dumps(permissions)}|{json.dumps(options)}"
        lines += make_sheet_rows(sheet_id, f"{action}_filters", line)
        for permission in PERMISSIONS:
            key = (name, permission)
            if action == "grant" and permission in permissions:
                grant_state[key] = grant_state.get(key, False) or permission in options
            elif action == "revoke" and permission in permissions:
                grant_state.pop(key, None)
            elif action == "revoke" and permission in options and key in grant_state:
                grant_state[key] = False
    rng.shuffle(lines)
    expected_rows = [
        ("R", "CELL_FILTER", f"db.t/{name}", p, grantable)
        for (name, p), grantable in grant_state.items()
    ]
    return records, lines, bag(expected_rows)


def test_replay_matches_applying_requests_sequentially(spark, tmp_path):
    records, lines, expected = generate_grant_history(9)
    invalid_sheet = make_sheet_rows(
        999, "grant_filters", 'r|never|db|t|["SELECT"]|[]', "r|cut off"
    )
    lake = create_test_lake(
        spark,
        tmp_path,
        permission_records=records,
        sheet_lines=lines + invalid_sheet,
        lake_roles=ROLES,
    )
    for _ in range(2):
        assert bag(run_job(policy.replay_grant_sheets, lake)) == expected


def test_stream_handles_out_of_order_requests_restarts_and_duplicates(spark, tmp_path):
    records, lines, expected = generate_grant_history(10)
    lines += make_sheet_rows(
        999, "grant_location", 'r|here|["A"]|["A"]', "gone|there|[]|[]"
    )
    expected += bag([("R", "DATA_LOCATION", "here", "A", True)])
    lake = create_test_lake(
        spark, tmp_path, permission_records=records, lake_roles=ROLES
    )
    for batch_lines in (lines[150:], lines[:150], lines[100:200]):
        batch_df = table(spark, "sheet_lines", batch_lines)
        batch_df.write.parquet(lake.source_path("sheet_lines"), "append")
        grants_df = run_job(stream_grant_requests, lake)
    assert bag(grants_df) == expected
    assert bag(run_job(stream_grant_requests, lake)) == expected
    quarantined_df = spark.read.parquet(lake.path(QUARANTINE_TABLE)).select(
        "line", "problem"
    )
    assert bag(quarantined_df) == bag([("gone|there|[]|[]", "unknown_role")])


def process_request_lines(lake, lines):
    """Append sheet lines to the inbox, run the stream and return (filter name, grantable) pairs."""
    table(lake.spark, "sheet_lines", lines).write.parquet(lake.path("inbox"), "append")
    grants_df = run_job(stream_grant_requests, lake, inbox=lake.path("inbox"))
    return sorted(
        (row.resource.removeprefix("db.t/"), row.grantable)
        for row in grants_df.collect()
    )


def make_request_line(filter_name, permissions='["SELECT"]', options="[]"):
    return f"r|{filter_name}|db|t|{permissions}|{options}"


def test_stream_does_not_revert_batch_job_changes(spark, tmp_path):
    grantable_line = make_request_line("b", options='["SELECT"]')
    stream_lines = [
        *make_sheet_rows(1, "grant_filters", make_request_line("a"), grantable_line),
        *make_sheet_rows(2, "revoke_filters", make_request_line("c")),
    ]
    batch_lines = [
        *make_sheet_rows(
            3,
            "revoke_filters",
            make_request_line("a"),
            make_request_line("b", "[]", '["SELECT"]'),
        ),
        *make_sheet_rows(4, "grant_filters", make_request_line("c")),
    ]
    lake = create_test_lake(
        spark,
        tmp_path,
        permission_records=[],
        sheet_lines=batch_lines,
        lake_roles=ROLES,
    )
    assert process_request_lines(lake, stream_lines) == [("a", False), ("b", True)]
    run_job(policy.revoke_by_cell_filters, lake)
    run_job(policy.grant_by_cell_filters, lake)
    unrelated_lines = make_sheet_rows(5, "grant_filters", make_request_line("d"))
    assert process_request_lines(lake, stream_lines + unrelated_lines) == [
        ("b", False),
        ("c", False),
        ("d", False),
    ]
    assert ("a", False) in process_request_lines(
        lake, make_sheet_rows(6, "grant_filters", make_request_line("a"))
    )


def test_micro_batch_writes_only_changes_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_VERSION", 1)
    records = [
        make_permission_record(f"P{n}", catalog={"catalog_id": "1"}) for n in range(500)
    ]
    lake = create_test_lake(
        spark, tmp_path, permission_records=records, lake_roles=ROLES
    )
    for sheet_id in range(3):
        lines_df = table(
            spark,
            "sheet_lines",
            make_sheet_rows(sheet_id, "grant_filters", make_request_line(sheet_id)),
        )
        lines_df.coalesce(1).write.parquet(lake.path("inbox"), "append")
    stream_df = read_table_stream(
        spark, lake.path("inbox"), SHEET_LINES, files_per_batch=1
    )
    follow_requests(stream_df, lake).awaitTermination()
    commit_dirs = Path(lake.path("grant_history")).iterdir()
    row_counts = {
        commit_dir.name: spark.read.parquet(str(commit_dir)).count()
        for commit_dir in commit_dirs
    }
    assert row_counts == {"v00000003": 502, "a00000004": 1, "v00000005": 503}
    assert lake.grants().count() == 503


def test_grant_and_revoke_by_tags_ignore_term_order(spark, tmp_path):
    tag_policy = {"resource_type": "TABLE", "expression": make_tag_terms(b="21", a="1")}
    records = [
        make_permission_record("R", ["SELECT", "DROP"], lf_tag_policy=tag_policy)
    ]
    records.append(
        make_permission_record(
            "R", lf_tag_policy={**tag_policy, "resource_type": "DATABASE"}
        )
    )
    equivalent_expr = 'a|["1"]|b|["1","2","2"]|a|["1"]'
    extra_term_expr = 'a|["1"]|b|["1","2"]|c|[]'
    lines = [
        *make_sheet_rows(
            1,
            "grant_tags",
            f'r|{equivalent_expr}|["SELECT","ALTER"]|["SELECT","INSERT"]',
        ),
        *make_sheet_rows(
            2,
            "revoke_tags",
            f'r|{equivalent_expr}|["ALTER"]|["SELECT"]',
            f'r|{extra_term_expr}|["DROP"]|[]',
        ),
    ]
    lake = create_test_lake(
        spark, tmp_path, permission_records=records, sheet_lines=lines, lake_roles=ROLES
    )
    initial_grants = bag(lake.grants().drop("detail"))

    def run_and_get_outcomes(job):
        rows = run_job(job, lake).collect()
        assert {row.resource for row in rows} == {"a=1;b=1,2"}
        return {row.permission: row.outcome for row in rows}

    expected_grant_outcomes = {"SELECT": "upgraded", "ALTER": "added", "DROP": "kept"}
    assert run_and_get_outcomes(policy.grant_by_tags) == expected_grant_outcomes
    assert set(run_and_get_outcomes(policy.grant_by_tags).values()) == {"kept"}
    expected_revoke_outcomes = {
        "SELECT": "downgraded",
        "ALTER": "removed",
        "DROP": "kept",
    }
    assert run_and_get_outcomes(policy.revoke_by_tags) == expected_revoke_outcomes
    assert bag(lake.grants().drop("detail")) == initial_grants
    exported_df = run_job(audit.export_permissions, lake).select("kind", "permissions")
    assert bag(exported_df) == bag(
        [("LF_TAG_POLICY_TABLE", "DROP,SELECT"), ("LF_TAG_POLICY_DATABASE", "SELECT")]
    )


def test_rejects_unknown_resource_type(spark):
    grants_df = grants.records_to_grants(table(spark, "permission_records", []))
    with pytest.raises(ValueError, match="COLUMNS"):
        grants.permissions_by_resource_type(grants_df, ["TABLE", "COLUMNS"])


def to_export_format(value):
    if isinstance(value, list):
        return [to_export_format(item) for item in value]
    if not isinstance(value, dict):
        return value
    if "column_names" in value and not value["column_names"]:
        value = {**value, "column_names": None, "column_wildcard": {}}
    return {
        name.title().replace("_", "").replace("Lf", "LF"): to_export_format(item)
        for name, item in value.items()
        if item is not None
    }


def test_overwritten_snapshot_contains_each_record_exactly_once(
    spark, data_dir, tmp_path
):
    lake = Lake(spark, data_dir, tmp_path)
    records_df = lake.table("permission_records")
    run_job(audit.export_permissions, lake)
    report_df = run_job(audit.export_permissions, lake)
    expected = (
        {
            "Principal": {"DataLakePrincipalIdentifier": row.principal},
            "Resource": to_export_format(row.resource.asDict(recursive=True)),
            "Permissions": row.permissions,
            "PermissionsWithGrantOption": row.permissions_with_grant,
        }
        for row in records_df.collect()
    )
    actual = (json.loads(row.json_line) for row in report_df.collect())
    assert sorted(map(json.dumps, actual)) == sorted(map(json.dumps, expected))
    snapshot_df = read_permission_snapshot(spark, lake.path("permission_snapshot"))
    assert bag(snapshot_df.drop("json_line")) == bag(records_df)
    exploded_df = report_df.selectExpr(
        "principal", "kind", "resource", "explode(split(permissions, ','))"
    )
    assert set(bag(exploded_df)) == set(
        bag(grants.records_to_grants(records_df).select(*grants.GRANT_KEY))
    )
