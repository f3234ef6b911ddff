import json

import pytest

from lakewarden import Lake
from lakewarden.operators import configs
from lakewarden.operators.json_schema import validate_json_documents
from lakewarden.plans import deploy, policy
from tests.helpers import (
    bag,
    create_df,
    make_permission_record,
    run_job,
    create_test_lake,
    table,
)

REQUIRED_ENTRY_KEYS = configs.APP_SCHEMA["properties"]["athena_tables"]["items"][0][
    "required"
]


def entry(name, **changes):
    return {**dict.fromkeys(REQUIRED_ENTRY_KEYS, "x"), "table_name": name, **changes}


def make_app_config(*entries, **db_overrides):
    db_metadata = {"description": "", "classification": "", "owner": ""}
    return json.dumps(
        {
            "_comment": "",
            "database": {
                "name": "db",
                "include_env_suffix": "true",
                **db_metadata,
                **db_overrides,
            },
            "athena_tables": list(entries),
            "folders": [],
        }
    )


def permissions(role, *table_names, **changes):
    tables = [
        {"name": n, "permissions": ["SELECT"], "grantable": [], **changes}
        for n in table_names
    ]
    return json.dumps(
        {"grants": [{"role": role, "bucket_label": "x", "table": tables}]}
    )


def collect_violations(spark, schema, *documents):
    documents_df = create_df(spark, enumerate(documents), "n int, document string")
    violations = validate_json_documents(documents_df, "document", schema).collect()
    return [
        sorted((v.path, v.rule) for v in violations if v.n == n)
        for n in range(len(documents))
    ]


def test_reports_app_config_schema_violations(spark):
    valid_config = make_app_config(entry("t"))
    syntax_error = [("$", "syntax")]
    suffix_path = "$.database.include_env_suffix"
    # The invalid documents are synthetic test data.
    cases = {
        valid_config: [],
        f" \n{valid_config}\n": [],
        valid_config[:-1] + ', "_comment": "again"}': [],
        valid_config[:-1] + ', "_comment": 1}': [("$._comment", "type")],
        None: syntax_error,
        "": syntax_error,
        valid_config[:-9]: syntax_error,
        valid_config + " x": syntax_error,
        valid_config + "]": syntax_error,
        f"{valid_config},{valid_config}": syntax_error,
        valid_config.replace('"', "'"): syntax_error,
        "null": [("$", "type")],
        f"[{valid_config}]": [("$", "type")],
        json.dumps(valid_config): [("$", "type")],
        make_app_config(): [("$.athena_tables", "minItems")],
        make_app_config(entry("t"), owner=None): [("$.database.owner", "type")],
        make_app_config(entry("t"), include_env_suffix=True): [
            (suffix_path, "enum"),
            (suffix_path, "type"),
        ],
        make_app_config(entry("t"), include_env_suffix="True"): [(suffix_path, "enum")],
        make_app_config(entry("t"), location={"s3_label": ""}): [
            ("$.database.location.s3_path", "required")
        ],
        make_app_config(entry("t"), location=[]): [("$.database.location", "type")],
        make_app_config(entry(7)): [("$.athena_tables[0].table_name", "type")],
        make_app_config(None): [("$.athena_tables[0]", "type")],
        make_app_config(entry("t"), {}, 5): [],
    }
    assert collect_violations(spark, configs.APP_SCHEMA, *cases) == list(cases.values())


def test_validates_nested_array_items_against_union_type(spark):
    schema = json.dumps(
        {"items": {"items": {"type": ["integer", "null"]}}, "title": "grid"}
    )
    (violations,) = collect_violations(
        spark, schema, '[[1, null], 7, [2.5, "3", true]]'
    )
    assert violations == [("$[2][0]", "type"), ("$[2][1]", "type"), ("$[2][2]", "type")]


def test_unsupported_schema_keyword_is_rejected(spark):
    with pytest.raises(ValueError, match="pattern"):
        collect_violations(spark, {"properties": {"a": {"pattern": "x"}}}, "{}")


def test_deploy_targets_keep_first_entry_and_ignore_non_string_values(spark):
    entries = [
        entry("a", label="in", location_dir="/d/"),
        entry("a"),
        entry("b", label=1),
    ]
    location = {"s3_label": "p", "s3_path": "/q"}
    document = make_app_config(
        *entries, entry(2), include_env_suffix="false", location=location
    )
    parsed_df = configs.parse_configs(
        table(spark, "app_configs", [(1, "Prod", "qa", document, None)])
    )
    assert bag(configs.get_deploy_targets(parsed_df)) == bag(
        [
            (1, "a", "db", "lake://prod-qa-p/q/", "lake://prod-qa-in/d//a", "x/x"),
            (1, "b", "db", "lake://prod-qa-p/q/", None, "x/x"),
        ]
    )


def test_permission_document_with_schema_mismatch_has_no_entries(spark):
    documents = [
        permissions("r", "t", "T"),
        permissions("r", "t", permissions=[1]),
        "[]",
    ]
    rows = [
        (n, "p", "dev", make_app_config(entry("t")), document)
        for n, document in enumerate(documents)
    ]
    parsed_df = configs.parse_configs(table(spark, "app_configs", rows))
    expected = [(0, "T", "permissions"), (1, "t", "deployment"), (2, "t", "deployment")]
    assert bag(configs.find_table_list_mismatches(parsed_df)) == bag(expected)


def test_named_tables_are_granted_only_by_valid_configs(spark, tmp_path):
    table_names = ("a_1_z", "ax1_z")
    documents = [
        (
            make_app_config(*map(entry, table_names)),
            permissions("r-{env}", *table_names),
        ),
        ("{}", permissions("r-dev")),
        (make_app_config(entry("a_2_z")), permissions("r-dev", "a_2_z", "more")),
        (make_app_config(entry("a_3_z")), permissions("r-{env}-{env}", "a_3_z")),
        (make_app_config(entry("other")), permissions("r-dev", "other")),
    ]
    lake = create_test_lake(
        spark,
        tmp_path,
        app_configs=[(n, "p", "dev", *pair) for n, pair in enumerate(documents)],
        lake_roles=[("r-dev", "R")],
        permission_records=[
            make_permission_record("R", ["ALTER"], database={"name": "db_dev"})
        ],
    )
    expected_grant = ("R", "db_dev.a_1_z", "SELECT", False)
    for outcome in ("added", "kept"):
        report_df = run_job(policy.grant_named_tables, lake, prefix="a_", suffix="_z")
        assert bag(report_df) == bag([(*expected_grant, outcome)])
    reasons = [
        "invalid_config",
        "table_lists_differ",
        "unknown_role",
        "no_table_selected",
    ]
    rejected_df = lake.published("refused_configs").select("config_id", "reason")
    assert bag(rejected_df) == bag(enumerate(reasons, start=1))
    report_df = run_job(policy.revoke_named_tables, lake, prefix="a", suffix="")
    assert bag(report_df) == bag([(*expected_grant, "removed")])
    assert bag(lake.published("grants").select("kind")) == bag([("DATABASE",)])


def test_deploy_application_is_idempotent(spark, data_dir, tmp_path):
    lake = Lake(spark, data_dir, tmp_path)
    before_df = lake.table("catalog_tables")
    change_filter = "action IN ('create', 'recreate')"
    changed_df = run_job(deploy.deploy_application, lake).filter(change_filter)
    assert changed_df.count() > 0
    assert run_job(deploy.deploy_application, lake).filter(change_filter).count() == 0
    unchanged_df = before_df.join(changed_df, ["db_name", "table_name"], "left_anti")
    assert unchanged_df.exceptAll(
        lake.table("catalog_tables").select(*unchanged_df.columns)
    ).isEmpty()
