"""Tests for governed reads. Predicates are stored as data, so expected results are built per filter."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from lakewarden import Column, Lake
from lakewarden.operators.filters import (
    count_visible,
    exclude_columns,
    build_extracts_spec,
    write_filter_extracts,
)
from lakewarden.operators.governed import (
    AccessDeniedError,
    AccessRule,
    apply_access_rules,
)
from lakewarden.plans import access
from lakewarden.plans.sql import prepend_shared_sql
from lakewarden.registrations import THIRD_WEEK
from lakewarden.session import session_settings
from lakewarden.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    bag,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    make_permission_record,
    run_job,
    create_test_lake,
    table,
)

ROWS = [(1, "a", "x"), (2, "b", "y"), (2, "b", "y"), (3, "c", "z"), (None, "d", "w")]


def rule(predicate, *columns):
    return AccessRule(predicate, frozenset(columns))


@pytest.fixture
def people(spark):
    return create_df(spark, ROWS, "n int, name string, note string")


def test_cell_is_visible_only_if_same_grant_covers_row_and_column(people):
    rules = [rule("n <= 2 -- the first two", "name"), rule("n >= 2", "note")]
    assert bag(apply_access_rules(people, rules)) == bag(
        [("a", None), ("b", "y"), ("b", "y"), (None, "z")]
    )


def test_grants_are_additive(people):
    rules = [rule("n = 1", "name", "note"), rule(None, "note")]
    assert bag(apply_access_rules(people, rules)) == bag(
        ("a" if n == 1 else None, note) for n, _, note in ROWS
    )


def test_excluded_columns_cannot_be_referenced(people):
    governed_df = apply_access_rules(people, [rule("n > 0", "name")])
    for restricted_df in (governed_df, exclude_columns(people, ["n", "NAME"])):
        assert restricted_df.columns[0] == "name"
        for operation in (
            restricted_df.select,
            restricted_df.orderBy,
            restricted_df.filter,
        ):
            with pytest.raises(AnalysisException):
                operation(expr("n = 1"))


def test_read_without_grants_is_denied_and_logged(spark, tmp_path):
    table_ref = {"database_name": access.DATABASE, "table_name": "reg_3wk"}
    lake = create_test_lake(
        spark,
        tmp_path,
        reg_3wk=[{"name": "someone"}],
        lake_roles=[("reader", "R")],
        tag_assignments=[],
        cell_filters=[(access.DATABASE, "reg_3wk", "all", "true", [])],
        permission_records=[
            make_permission_record(
                "R", ["DESCRIBE"], data_cells_filter={**table_ref, "name": "all"}
            ),
            make_permission_record(
                "R", data_cells_filter={**table_ref, "name": "deleted"}
            ),
        ],
    )
    for role in ("reader", "stranger"):
        with pytest.raises(AccessDeniedError):
            access.read_as_role(lake, "reg_3wk", role)
    report_df = run_job(access.read_by_cell_grants, lake, role="reader")
    assert (report_df.columns, report_df.count()) == (list(access.ADVISING_COLUMNS), 0)
    assert lake.published("refused_reads").first().role_name == "reader"
    assert run_job(access.visible_rows_by_principal, lake).count() == 0
    assert run_job(access.apply_row_filter, lake).count() == 0
    assert run_job(access.exclude_columns, lake, table="reg_3wk").count() == 0


def fetch_cell_filters(duck, table_name):
    return duck.sql(
        f"""SELECT filter_name, row_expression, excluded_columns FROM cell_filters
            WHERE db_name = '{access.DATABASE}' AND table_name = '{table_name}'"""
    ).fetchall()


def masked_table_sql(duck, table_name, role, columns, kind_condition="true"):
    """Build a SQL query that applies the role's row filters and cell masking to the table."""
    column_predicates = duck.sql(prepend_shared_sql(f"""-- uses: coverage
            SELECT column_name, coalesce(row_expression, 'true')
            FROM coverage c JOIN lake_roles USING (principal)
            LEFT JOIN cell_filters f
                ON resource = f.db_name || '.' || f.table_name || '/' || filter_name
            WHERE role_name = '{role}' AND c.table_name = '{table_name}'
              AND c.db_name = '{access.DATABASE}' AND {kind_condition}""")).fetchall()

    def build_predicate(column=None):
        return (
            " OR ".join({f"({p})" for c, p in column_predicates if column in (None, c)})
            or "false"
        )

    select_list = ", ".join(
        f"if({build_predicate(column)}, t.{column}, NULL) AS {column}"
        for column in columns
    )
    return f"SELECT {select_list} FROM {table_name} t WHERE {build_predicate()}"


def test_read_by_cell_grants(spark, data_dir, duck):
    report_df = access.read_by_cell_grants(spark, data_dir)
    kind_condition = "kind = 'CELL_FILTER'"
    expected_sql = masked_table_sql(
        duck, "reg_3wk", "enroll-prod-advisor", access.ADVISING_COLUMNS, kind_condition
    )
    assert_matches_sql(report_df, duck, expected_sql)
    plan = get_physical_plan(report_df)
    assert "EqualTo(campus_registered_code,01)" in plan
    assert "Exchange" not in plan and "ethnic" not in plan


def test_governed_enrollment_report(spark, data_dir, duck):
    masked_sql = masked_table_sql(
        duck, "reg_eot", "enroll-prod-planner", access.REPORT_COLUMNS
    )
    expected_sql = f"""
        SELECT year_registered, campus_registered_code, student_level_code,
               count(*) AS registrations, count(DISTINCT identification_number) AS students,
               sum(units_completed_ttd)::DOUBLE AS units,
               sum(professional_school_fee_amount) AS fees
        FROM ({masked_sql}) GROUP BY ALL"""
    assert_matches_sql(
        access.governed_enrollment_report(spark, data_dir), duck, expected_sql
    )
    view_df = spark.table("`reg_eot_for_enroll-prod-planner`")
    all_columns = Lake(spark, data_dir).table("reg_eot").columns
    expected_view_sql = masked_table_sql(
        duck, "reg_eot", "enroll-prod-planner", all_columns
    )
    assert_matches_sql(view_df, duck, expected_view_sql)


def test_apply_row_filter(spark, data_dir, duck):
    (predicate,) = [
        p
        for name, p, _ in fetch_cell_filters(duck, "reg_3wk")
        if name == "recent_seniors"
    ]
    expected_sql = (
        f"SELECT {', '.join(access.PROGRESS_COLUMNS)} FROM reg_3wk WHERE {predicate}"
    )
    assert_matches_sql(access.apply_row_filter(spark, data_dir), duck, expected_sql)


def test_visible_rows_by_principal(spark, data_dir, duck):
    principal_filters = duck.sql(prepend_shared_sql(f"""-- uses: grants
            SELECT principal, list((row_expression, excluded_columns))
            FROM grants JOIN cell_filters USING (db_name, table_name, filter_name)
            WHERE permission = 'SELECT' AND db_name = '{access.DATABASE}' AND table_name = 'reg_3wk'
            GROUP BY principal""")).fetchall()

    def count_visible_values(column, filters):
        predicate = (
            " OR ".join(f"({p})" for p, excluded in filters if column not in excluded)
            or "false"
        )
        return duck.sql(
            f"SELECT count({column}) FROM reg_3wk WHERE {predicate}"
        ).fetchall()[0][0]

    count_columns = ("*", "name", "social_security_number")
    expected = [
        (
            principal,
            len(filters),
            *(count_visible_values(column, filters) for column in count_columns),
        )
        for principal, filters in principal_filters
    ]
    assert expected
    assert bag(access.visible_rows_by_principal(spark, data_dir)) == bag(expected)


def test_overlapping_filters_do_not_double_count_rows(spark, people):
    filters = [
        (f"P{n % 2}", f"n > {n}", ["name"] if n == 0 else []) for n in range(100)
    ]
    schema = "principal string, row_expression string, excluded_columns array<string>"
    counts_df = count_visible(
        people, create_df(spark, filters, schema), {"names": "name"}
    )
    assert bag(counts_df) == bag([("P0", 50, 4, 1), ("P1", 50, 3, 3)])


def test_extracts_contain_only_rows_and_columns_allowed_by_filter(
    spark, data_dir, duck, tmp_path
):
    lake = Lake(spark, data_dir, tmp_path)
    metrics_by_filter = {
        row[0]: row[1:] for row in run_job(access.write_filter_extracts, lake).collect()
    }
    filters = fetch_cell_filters(duck, "reg_eot")
    assert len(metrics_by_filter) == len(filters)
    for name, predicate, excluded in filters:
        visible_columns = [
            column for column in lake.table("reg_eot").columns if column not in excluded
        ]
        files = get_file_mtimes(lake.path("extracts", "reg_eot", f"filter_name={name}"))
        assert files and all(
            pq.read_schema(file).names == visible_columns for file in files
        )
        students_expr = (
            "NULL"
            if access.STUDENT_ID in excluded
            else f"count(DISTINCT {access.STUDENT_ID})"
        )
        fees_expr = "NULL" if access.FEES in excluded else f"sum({access.FEES})"
        metrics_sql = f"SELECT count(*), {len(visible_columns)}, {students_expr}, {fees_expr} FROM reg_eot WHERE {predicate}"
        assert [metrics_by_filter[name]] == duck.sql(metrics_sql).fetchall()


def test_rerun_overwrites_extract_even_when_result_is_empty(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path, reg_eot=[{"name": "a"}, {"name": "b"}])
    all_columns = lake.table("reg_eot").columns

    def run_extract(predicate, excluded):
        filter_rows = [
            (access.DATABASE, "reg_eot", "../o'dd name", predicate, excluded)
        ]
        lake.publish("cell_filters", table(spark, "cell_filters", filter_rows))
        return run_job(access.write_filter_extracts, lake).first()[1:3]

    assert run_extract("true", []) == (2, len(all_columns))
    assert run_extract("name = 'a'", all_columns) == (1, 0)
    assert run_extract("name = 'z'", ["name"]) == (0, len(all_columns) - 1)
    (file,) = get_file_mtimes(lake.path("extracts"))
    assert Path(file).parent.parent.name == "reg_eot"
    assert "name" not in pq.read_schema(file).names


def test_extract_is_cleared_when_filter_is_deleted(
    spark, tmp_path, people, chunks_of_three
):
    def run_extracts(filter_names):
        filters_df = table(
            spark,
            "cell_filters",
            [("db", "t", name, "n = 1", []) for name in filter_names],
        )
        assert sorted(write_filter_extracts(people, filters_df, str(tmp_path))) == list(
            filter_names
        )
        return bag(
            read_table(spark, build_extracts_spec(str(tmp_path), [Column("name")]))
        )

    for filter_names in ("abcdefghij", "b"):
        assert run_extracts(filter_names) == bag(("a", name) for name in filter_names)


def test_filter_excluding_all_columns_still_returns_matching_rows(spark, tmp_path):
    table_ref = {"database_name": access.DATABASE, "table_name": "reg_3wk"}
    filters = {
        "shown": ("name = 'a'", []),
        "blank": ("name = 'b'", THIRD_WEEK.typed.column_names),
    }
    lake = create_test_lake(
        spark,
        tmp_path,
        reg_3wk=[{"name": name} for name in "abc"],
        lake_roles=[("reader", "R")],
        cell_filters=[
            (*table_ref.values(), name, *definition)
            for name, definition in filters.items()
        ],
        permission_records=[
            make_permission_record("R", data_cells_filter={**table_ref, "name": name})
            for name in filters
        ],
    )
    report_df = run_job(
        access.read_by_cell_grants, lake, role="reader", columns=["name"]
    )
    assert bag(report_df) == bag([("a",), (None,)])


def test_count_visible_salts_join_on_shared_predicate(spark, people):
    filters = [
        (f"P{n}", predicate, [])
        for n in range(20)
        for predicate in ("n > 0", f"n = {n}")
    ]
    schema = "principal string, row_expression string, excluded_columns array<string>"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            count_visible(people, create_df(spark, filters, schema), {})
        )
    assert re.search(r"hashpartitioning\(predicate#\d+L, _salt#", plan)
