"""Test governance jobs on synthetic tables that are small on disk but too large to broadcast."""

import pytest

from lakewarden.plans import audit, policy
from lakewarden.session import session_settings
from tests.helpers import (
    bag,
    columns,
    make_permission_record,
    make_sheet_rows,
    create_test_lake,
    make_tag_terms,
)

# Each name is used for a table and for its associated role, tag and cell filter.
LONG_NAMES = [f"{'wide' * 500}{number}" for number in range(1200)]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    catalog_tables = []
    declared_tables = []
    assignments = []
    filters = []
    permissions = []
    for name in LONG_NAMES:
        base_table, view = (
            {"db_name": "db", "table_name": table_name}
            for table_name in (name, f"{name}_view")
        )
        catalog_tables += [
            {
                **base_table,
                "table_type": "EXTERNAL_TABLE",
                "column_defs": columns("id", "pay"),
            },
            {**view, "table_type": "VIRTUAL_VIEW", "column_defs": columns("id")},
        ]
        declared_tables += [
            base_table,
            {**view, "view_sql": f"SELECT id FROM %%DATABASE%%.{name}"},
        ]
        assignments += [
            ("db", name, None, "sensitivity", "open"),
            ("db", name, "pay", "sensitivity", "restricted"),
            ("db", f"{name}_view", None, name, "yes"),
        ]
        filters.append(("db", name, name, "id > 0", ["pay"]))
        filter_resource = {"database_name": "db", "table_name": name, "name": name}
        tag_policy = {
            "resource_type": "TABLE",
            "expression": make_tag_terms(**{name: ["yes"]}),
        }
        permissions += [
            make_permission_record(name, data_cells_filter=filter_resource),
            make_permission_record(name, lf_tag_policy=tag_policy),
        ]
    sheet_lines = [
        *make_sheet_rows(1, "create_tags", *(f'{name}|["yes"]' for name in LONG_NAMES)),
        *make_sheet_rows(
            2,
            "revoke_filters",
            *(f'{name}|{name}|db|{name}|["SELECT"]|[]' for name in LONG_NAMES),
        ),
        *make_sheet_rows(3, "get_tags", *(f"db|{name}" for name in LONG_NAMES)),
    ]
    return create_test_lake(
        spark,
        tmp_path_factory.mktemp("wide"),
        catalog_tables=catalog_tables,
        declared_tables=declared_tables,
        tag_assignments=assignments,
        cell_filters=filters,
        permission_records=permissions,
        lake_roles=[(name, name) for name in LONG_NAMES],
        sheet_lines=sheet_lines,
    )


def run_with_broadcast_limit(job, lake, **options):
    with session_settings(lake.spark, {"spark.sql.maxBroadcastTableSize": "2m"}):
        return bag(job(lake.spark, lake.data_dir, **options))


def expected_rows_for_names(build_rows):
    return bag(row for name in LONG_NAMES for row in build_rows(name))


def test_tag_inheritance_avoids_large_broadcast(lake):
    assert run_with_broadcast_limit(
        policy.effective_tags, lake
    ) == expected_rows_for_names(
        lambda name: [
            ("db", name, None, "sensitivity", "open", False),
            ("db", name, "id", "sensitivity", "open", True),
            ("db", name, "pay", "sensitivity", "restricted", False),
            ("db", f"{name}_view", None, name, "yes", False),
            ("db", f"{name}_view", "id", name, "yes", True),
        ]
    )


def test_resource_tag_lookup_avoids_large_broadcast(lake):
    assert run_with_broadcast_limit(
        policy.get_resource_tags, lake
    ) == expected_rows_for_names(
        lambda name: [
            ("db", name, None, True, "sensitivity=open"),
            ("db", name, "id", True, "sensitivity=open"),
            ("db", name, "pay", True, "sensitivity=restricted"),
        ]
    )


def test_restricted_column_exposure_avoids_large_broadcast(lake):
    assert run_with_broadcast_limit(
        audit.restricted_column_exposure, lake
    ) == expected_rows_for_names(
        lambda name: [
            ("db", name, "pay", "restricted", 0, 0, 0),
            ("db", f"{name}_view", "id", None, 1, 1, 0),
        ]
    )


def test_access_change_preview_avoids_large_broadcast(lake):
    expected = bag((name, "db", name, 1, 0, 0, 1) for name in LONG_NAMES)
    assert run_with_broadcast_limit(audit.access_change_preview, lake) == expected


def test_view_access_gaps_avoids_large_broadcast(lake):
    expected = bag((name, "db", f"{name}_view", name, 1, 1) for name in LONG_NAMES)
    assert run_with_broadcast_limit(audit.view_access_gaps, lake) == expected


def test_reapplying_policy_sheets_avoids_large_broadcast(lake, tmp_path):
    expected = bag((name, "db", f"{name}_view", None, "id") for name in LONG_NAMES)
    for job_options in ({}, {"database": "db"}):
        assert (
            run_with_broadcast_limit(
                audit.policy_sheets_to_access, lake, work_dir=tmp_path, **job_options
            )
            == expected
        )
