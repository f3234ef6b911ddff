"""Test the access jobs on a small data lake with hand-computed expected results."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from lakewarden import Lake
from lakewarden.plans import access, audit, deploy, policy
from lakewarden.plans.sql import load_equivalent_sql, prepend_shared_sql
from lakewarden.schemas import SOURCE_TABLES
from tests.helpers import (
    assert_matches_sql,
    bag,
    columns,
    make_permission_record,
    make_registration,
    run_job,
    make_sheet_rows,
    get_shuffle_row_counts,
    create_test_lake,
    table,
    make_tag_terms,
    write_file,
)

MICROS_PER_DAY = 86_400 * 10**6


def make_catalog_table(name, *column_names, location=None, table_type="EXTERNAL_TABLE"):
    return {
        "db_name": "db",
        "table_name": name,
        "column_defs": columns(*column_names[:-1]),
        "partition_keys": columns(column_names[-1]),
        "location": location,
        "table_type": table_type,
    }


def table_resource(name, database="db"):
    return {"table": {"database_name": database, "name": name}}


def columns_resource(name, *column_names):
    selected_columns = list(column_names) or None
    return {
        "table_with_columns": {
            "database_name": "db",
            "name": name,
            "column_names": selected_columns,
        }
    }


def filter_resource(name):
    return {
        "data_cells_filter": {"database_name": "db", "table_name": "t", "name": name}
    }


def tag_policy_resource(**tag_values):
    return {
        "lf_tag_policy": {
            "resource_type": "TABLE",
            "expression": make_tag_terms(**tag_values),
        }
    }


def make_location_grant(principal, path):
    return make_permission_record(
        principal, ["DATA_LOCATION_ACCESS"], data_location={"resource_arn": path}
    )


def with_submission_day(day, rows):
    return [{**row, "submitted_at": day * MICROS_PER_DAY - 1} for row in rows]


OPEN_RAW_TAG_EXPRESSION = 'sensitivity|["open"]|zone|["raw"]|zone|["raw"]'
TABLES = {
    "lake_roles": [("a", "A"), ("b", "B"), ("c", "C")],
    "catalog_tables": [
        make_catalog_table("t", "id", "ssn", "site", location="lake://db/t/"),
        make_catalog_table("u", "x", "y", location="lake://db/tu"),
        make_catalog_table("v", "id", table_type="VIRTUAL_VIEW"),
    ],
    "declared_tables": [
        make_catalog_table("t", "ID", "email", "site"),
        {
            "db_name": "db",
            "table_name": "v",
            "view_sql": "%%DATABASE%%.w, %%DATABASE%%.t",
        },
        {
            "db_name": "db",
            "table_name": "w",
            "view_sql": "%%DATABASE%%.v, %%DATABASE%%.u",
        },
    ],
    "tag_assignments": [
        ("db", "t", None, "sensitivity", "open"),
        ("db", "t", None, "zone", "raw"),
        ("db", "t", "ssn", "sensitivity", "restricted"),
    ],
    "cell_filters": [
        ("db", "t", "no_ssn", "id > 0", ["ssn"]),
        ("db", "t", "all", "true", []),
    ],
    "permission_records": [
        *[
            make_permission_record(
                "A", ["SELECT", "ALTER"], ["SELECT"], **table_resource("t")
            )
        ]
        * 2,
        make_permission_record("A", **tag_policy_resource(zone=["raw"])),
        make_permission_record("A", **columns_resource("v")),
        make_permission_record("B", **filter_resource("no_ssn")),
        make_permission_record("B", **columns_resource("t", "id", "gone")),
        make_permission_record("B", **table_resource("v")),
        make_permission_record("C", ["DROP"], **table_resource("u")),
        make_permission_record("C", **filter_resource("deleted")),
        make_permission_record("C", **table_resource("T")),
        make_permission_record("C", **table_resource("t", "other")),
        make_permission_record("X", **columns_resource("t", "ssn")),
        make_location_grant("A", "lake://db"),
        make_location_grant("A", "lake://db/t//"),
    ],
    "sheet_lines": [
        *make_sheet_rows(1, "get_tags", "db|t", "db|u", "db|T", "db|t"),
        *make_sheet_rows(
            2,
            "create_tags",
            'sensitivity|["open","restricted"]',
            'zone|["raw","typed"]',
        ),
        *make_sheet_rows(
            3, "add_tags", 'db|columns|u|zone|["raw"]|["x"]', 'db|table|u|unknown|["1"]'
        ),
        *make_sheet_rows(4, "create_filters", 'deleted|db|t|"site = 1"|["id"]'),
        *with_submission_day(
            2,
            make_sheet_rows(
                5, "grant_tags", f'c|{OPEN_RAW_TAG_EXPRESSION}|["SELECT"]|[]'
            ),
        ),
        *with_submission_day(
            3, make_sheet_rows(6, "revoke_filters", 'b|no_ssn|db|t|["SELECT"]|[]')
        ),
        *with_submission_day(
            4,
            make_sheet_rows(
                7, "grant_tags", f'c|{OPEN_RAW_TAG_EXPRESSION}|["SELECT"]|["SELECT"]'
            ),
        ),
        *with_submission_day(
            4,
            make_sheet_rows(8, "grant_filters", 'a|all|db|t|["SELECT"]|[]', "unsound"),
        ),
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return create_test_lake(spark, tmp_path_factory.mktemp("access"), **TABLES).data_dir


@pytest.fixture
def lake(spark, source, tmp_path):
    return Lake(spark, source, tmp_path / "work")


def test_effective_access_counts_each_column_once(lake):
    assert bag(run_job(audit.effective_table_access, lake).drop("db_name")) == bag(
        [
            ("A", "t", 3, 3, 3, "LF_TAG_POLICY_TABLE,TABLE"),
            ("A", "v", 1, 1, 1, "COLUMNS"),
            ("B", "t", 2, 1, 3, "CELL_FILTER,COLUMNS"),
            ("B", "v", 1, 1, 1, "TABLE"),
            ("X", "t", 1, 1, 3, "COLUMNS"),
        ]
    )


def test_exposure_includes_columns_without_readers(lake):
    assert bag(run_job(audit.restricted_column_exposure, lake).drop("db_name")) == bag(
        [
            ("t", "ssn", "restricted", 2, 1, 1),
            ("u", "x", None, 0, 0, 0),
            ("u", "y", None, 0, 0, 0),
            ("v", "id", None, 2, 0, 0),
        ]
    )


def test_change_preview_excludes_access_covered_by_other_grants(lake):
    expected = [("B", "db", "t", 2, 1, 0, 1), ("C", "db", "t", 0, 2, 2, 0)]
    assert bag(run_job(audit.access_change_preview, lake)) == bag(expected)
    assert lake.published_grants() is None


@pytest.mark.parametrize(
    "job", [audit.effective_table_access, audit.restricted_column_exposure]
)
def test_does_not_shuffle_principal_column_cross_product(spark, lake, job):
    wide_tables = [make_catalog_table("wide", *(f"c{n}" for n in range(100)))]
    reader_grants = [
        make_permission_record(f"P{n}", **table_resource("wide")) for n in range(50)
    ]
    lake.publish("catalog_tables", table(spark, "catalog_tables", wide_tables))
    lake.publish(
        "permission_records", table(spark, "permission_records", reader_grants)
    )
    report_df = run_job(job, lake)
    assert report_df.collect() and max(get_shuffle_row_counts(report_df)) < 1000


def test_location_report_uses_longest_prefix_match(lake):
    expected = [
        ("A", "db", "t", "lake://db/t", True),
        ("A", "db", "u", "lake://db", False),
    ]
    assert bag(run_job(audit.location_access_report, lake)) == bag(expected)


def test_stale_grants_report_first_failed_check(lake):
    assert bag(
        run_job(audit.stale_grants, lake).select("principal", "resource", "problem")
    ) == bag(
        [
            ("X", "db.t(ssn)", "unknown_principal"),
            ("C", "other.t", "missing_database"),
            ("C", "db.T", "missing_table"),
            ("C", "db.t/deleted", "missing_filter"),
            ("B", "db.t(gone,id)", "missing_column"),
        ]
    )


def test_role_report_distinguishes_full_and_partial_table_access(spark, lake, database):
    run_job(audit.role_permission_report, lake, database=database)
    assert bag(spark.table(f"{database}.role_permission_report")) == bag(
        [
            ("A", "db", "t", "a", "ALTER,SELECT", "SELECT", "all"),
            ("A", "db", "v", "a", "SELECT", "", "all"),
            ("B", "db", "t", "b", "SELECT", "", "partial"),
            ("B", "db", "v", "b", "SELECT", "", "all"),
            ("C", "db", "u", "c", "DROP", "", "none"),
            ("C", "db", "t", "c", "SELECT", "", "partial"),
            ("C", "db", "T", "c", "SELECT", "", "all"),
            ("C", "other", "t", "c", "SELECT", "", "all"),
            ("X", "db", "t", None, "SELECT", "", "partial"),
        ]
    )


def test_lists_direct_permissions_for_declared_or_named_tables(lake):
    def list_permissions(**options):
        permissions_df = run_job(audit.permissions_for_table, lake, **options)
        return bag(
            permissions_df.select("principal", "resource", "permission", "grantable")
        )

    view_grants = [("A", "db.v(*)", "SELECT", False), ("B", "db.v", "SELECT", False)]
    assert list_permissions(table="v") == bag(view_grants)
    assert list_permissions(database="db", table="u") == bag(
        [("C", "db.u", "DROP", False)]
    )
    assert list_permissions() - bag(view_grants) == bag(
        [
            ("A", "db.t", "SELECT", True),
            ("A", "db.t", "ALTER", False),
            ("B", "db.t/no_ssn", "SELECT", False),
            ("B", "db.t(gone,id)", "SELECT", False),
            ("C", "db.t/deleted", "SELECT", False),
            ("X", "db.t(ssn)", "SELECT", False),
        ]
    )


def test_reports_policy_impact_of_added_and_dropped_columns(lake):
    assert bag(
        run_job(deploy.drift_policy_impact, lake).drop("db_name", "table_name")
    ) == bag([("email", "added", 0, 0, 2, 0, 1), ("ssn", "dropped", 1, 1, 1, 1, 1)])


def test_tags_are_listed_for_existing_tables_and_their_columns(lake):
    assert bag(run_job(policy.get_resource_tags, lake).drop("db_name")) == bag(
        [
            *(
                ("t", name, True, "sensitivity=open;zone=raw")
                for name in (None, "id", "site")
            ),
            ("t", "ssn", True, "sensitivity=restricted;zone=raw"),
            *(("u", name, True, "") for name in (None, "x", "y")),
            ("T", None, False, None),
        ]
    )


def test_merged_tags_are_counted_per_defined_value(lake):
    assert bag(run_job(policy.merge_tags, lake)) == bag(
        [
            ("sensitivity", "open", 1, 0),
            ("sensitivity", "restricted", 0, 1),
            ("zone", "raw", 1, 1),
            ("zone", "typed", 0, 0),
        ]
    )


def test_grants_and_revokes_of_all_kinds_are_applied_in_one_step(spark, lake):
    def collect_changes(job):
        changes_df = run_job(job, lake).filter("outcome <> 'kept'")
        return bag(changes_df.select("principal", "resource", "grantable", "outcome"))

    lake.publish("app_configs", table(spark, "app_configs", []))
    assert collect_changes(policy.apply_grants) == bag(
        [("C", "sensitivity=open;zone=raw", True, "added")]
    )
    assert collect_changes(policy.apply_revokes) == bag(
        [("B", "db.t/no_ssn", False, "removed")]
    )
    assert lake.grants().count() == 14


def test_effective_access_reflects_all_policy_sheets(lake, tmp_path):
    expected = [
        ("A", "t", None, "id,site,ssn"),
        ("A", "u", None, "x"),
        ("A", "v", None, "id"),
        ("B", "t", None, "id"),
        ("B", "v", None, "id"),
        ("C", "t", None, "id,site"),
        ("C", "t", "site = 1", "site,ssn"),
        ("X", "t", None, "ssn"),
    ]
    for _ in range(2):
        report_df = run_job(
            audit.policy_sheets_to_access, lake, database="db", table="u"
        )
        assert bag(report_df.drop("db_name")) == bag(expected)
    assert bag(lake.published("table_grants").select("permission")) == bag([("DROP",)])
    assert bag(lake.published("sheet_errors").select("line")) == bag([("unsound",)])

    write_file(tmp_path / "more.csv", "HEADER", 'db|table|u|zone|["raw"]')
    run_job(
        policy.submit_sheets,
        lake,
        path=tmp_path / "more.csv",
        script="add_tags",
        env="dev",
    )
    expected[1] = ("A", "u", None, "x,y")
    assert bag(run_job(audit.policy_sheets_to_access, lake).drop("db_name")) == bag(
        expected
    )


def test_policy_sheets_to_access_matches_equivalent_sql(spark, data_dir):
    conn = duckdb.connect()
    for name in SOURCE_TABLES:
        conn.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    sql_by_job = load_equivalent_sql(Path(policy.__file__).parent)
    split_expr = "string_split(excluded_columns, ',') AS excluded_columns"
    filters_sql = (
        f"SELECT * REPLACE ({split_expr}) FROM ({sql_by_job['merge_cell_filters']})"
    )
    conn.execute(f"CREATE OR REPLACE TABLE cell_filters AS {filters_sql}")
    conn.execute(
        f"CREATE OR REPLACE TABLE tag_assignments AS {sql_by_job['merge_tag_assignments']}"
    )
    expected_sql = """-- uses: resource_columns, replayed_grants
        SELECT principal, c.db_name, c.table_name, row_expression,
               string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS column_names
        FROM replayed_grants JOIN resource_columns c USING (kind, resource)
        LEFT JOIN cell_filters f
            ON resource = f.db_name || '.' || f.table_name || '/' || filter_name
        WHERE whole_sheets AND permission = 'SELECT' GROUP BY ALL"""
    report_df = audit.policy_sheets_to_access(spark, data_dir)
    assert_matches_sql(report_df, conn, prepend_shared_sql(expected_sql))


def test_permission_history_tracks_validity_periods_across_runs(spark, lake, database):
    def collect_validity_periods(**options):
        run_job(audit.permission_history, lake, database=database, **options)
        history_df = spark.table(f"{database}.permission_history")
        dated_df = history_df.filter("coalesce(valid_from, valid_to) IS NOT NULL")
        return bag(dated_df.drop("kind", "resource", "permission"))

    jan_2, jan_3, jan_4 = (date(1970, 1, day) for day in (2, 3, 4))
    assert collect_validity_periods(through="1970-01-02") == bag(
        [("C", False, jan_2, None, None)]
    )
    expected = [
        ("B", False, None, jan_3, "removed"),
        ("C", False, jan_2, jan_4, "upgraded"),
        ("C", True, jan_4, None, None),
    ]
    assert collect_validity_periods() == bag(expected)


def test_reports_view_readers_missing_access_to_base_table_columns(lake):
    assert bag(run_job(audit.view_access_gaps, lake).drop("db_name")) == bag(
        [("A", "v", "u", 2, 0), ("B", "v", "t", 1, 1), ("B", "v", "u", 2, 0)]
    )


def test_tag_expressions_are_evaluated_per_grant(spark, tmp_path):
    tags = [(None, "zone", "raw"), (None, "level", "low"), ("name", "level", "high")]
    tags += [("major_code", "zone", "typed"), ("major_code", "level", "high")]
    lake = create_test_lake(
        spark,
        tmp_path,
        reg_eot=[make_registration("1", name="Jo", major_code="007")] * 2,
        lake_roles=[("reader", "R")],
        tag_assignments=[(access.DATABASE, "reg_eot", *tag) for tag in tags],
        permission_records=[
            make_permission_record(
                "R", **tag_policy_resource(zone=["raw"], level=["low"])
            ),
            make_permission_record(
                "R", **tag_policy_resource(zone=["typed"], level=["high"])
            ),
            make_permission_record(
                "R", ["DESCRIBE"], **tag_policy_resource(zone=["raw"])
            ),
        ],
    )
    requested_columns = ["identification_number", "name", "major_code"]
    report_df = run_job(
        access.read_by_tag_grants, lake, role="reader", columns=requested_columns
    )
    assert bag(report_df) == bag([("1", None, "007")] * 2)
