"""Tests for jobs that run on existing partitioned registration tables."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from lakewarden import Column
from lakewarden.operators.loading import Zones
from lakewarden.plans import ingest, scans, tables
from lakewarden.registrations import END_OF_TERM
from lakewarden.sources.tables import partition_path, write_table
from lakewarden.streaming.landing import stream_landing_to_typed
from tests.helpers import (
    bag,
    get_file_mtimes,
    make_registration,
    run_job,
    create_test_lake,
    table,
    write_file,
)


def make_registration_with_units(campus, units, **overrides):
    return make_registration(
        "1", term="3", campus=campus, units_completed_ttd=Decimal(units), **overrides
    )


def collect_campus_rows(report_df):
    return bag(row[3:] for row in report_df.collect())


@pytest.fixture
def zones(spark, tmp_path):
    zones = Zones(str(tmp_path / "work"))
    rows = [
        make_registration_with_units("01", 90),
        make_registration_with_units("02", 89),
        make_registration_with_units("03", 95),
    ]
    ingest.write_partitioned(table(spark, "reg_eot", rows), zones)
    return zones


def test_reload_overwrites_only_delivered_partitions(spark, tmp_path, zones):
    lake = create_test_lake(
        spark,
        tmp_path,
        landing_files=[(n, f"reg_eot_2023_3_0{n}_v1.txt", 0) for n in (2, 3, 4)],
        landing_lines=[(2, 1, "|" * 26 + "1.5"), (2, 2, "|" * 26 + "bad"), (4, 1, "")],
    )
    unchanged_partition = Path(
        partition_path(zones.typed(END_OF_TERM), make_registration_with_units("01", 0))
    )
    mtimes_before = get_file_mtimes(unchanged_partition)
    assert collect_campus_rows(
        run_job(ingest.reload_delivered_partitions, lake)
    ) == bag(
        [
            ("01", "kept", 1, 1, 90),
            ("02", "replaced", 1, 2, 1.5),
            ("03", "cleared", 1, 0, None),
            ("04", "added", 0, 1, None),
        ]
    )
    rerun_df = run_job(ingest.reload_delivered_partitions, lake)
    assert rerun_df.filter("rows_before <> rows_after").isEmpty()
    assert mtimes_before and get_file_mtimes(unchanged_partition) == mtimes_before


def test_write_summary_includes_new_batch_and_existing_partitions(spark, zones):
    batch_df = table(
        spark,
        "reg_eot",
        [make_registration_with_units("02", 1, reg_status_prior_to_withdrawal="C")] * 2,
    )
    expected = [("01", 1, 0, 90), ("02", 2, 2, 2), ("03", 1, 0, 95)]
    assert collect_campus_rows(ingest.write_partitioned(batch_df, zones)) == bag(
        expected
    )


def test_parquet_scan_returns_advanced_students_from_selected_campuses(spark, zones):
    assert bag(
        scans.scan_parquet(spark, zones).select("campus_registered_code")
    ) == bag([("01",)])


def test_archive_scan_reads_only_projected_partitions(spark, tmp_path):
    registrations_df = table(spark, "reg_eot", [make_registration_with_units("01", 7)])
    for partition_dir in ("01/2020/t3", "01/2021/t3", "01/2021/t2"):
        write_table(
            registrations_df,
            scans.archive_spec(tmp_path).one_partition(tmp_path / partition_dir),
        )
    assert bag(scans.scan_projected_partitions(spark, tmp_path)) == bag(
        [("2021", "3", "01", 1, 7)]
    )


def test_recovery_and_redeployment_report_affected_partitions(spark, zones, database):
    spec = zones.typed(END_OF_TERM)
    assert tables.recover_partitions(spark, spec, database).count() == 3
    write_table(
        table(spark, "reg_eot", [make_registration_with_units("04", 1, name="Jo")] * 2),
        spec,
    )
    assert collect_campus_rows(tables.recover_partitions(spark, spec, database)) == bag(
        [("04", 2)]
    )
    evolved_spec = replace(
        spec, columns=(*spec.columns, Column("advisor_code", "varchar(6)"))
    )
    assert ("04", "recreate", 140, 2, 2) in collect_campus_rows(
        tables.redeploy_table(spark, evolved_spec, database)
    )


def test_loading_report_counts_loaded_and_rejected_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    zones = Zones(str(tmp_path / "lake"))
    write_file(
        landing_dir / "reg_eot_2024_1_01_v1.txt", "|" * 26 + "2", "", "E|too long"
    )
    write_file(landing_dir / "reg_3wk_2024_1_02_v1.txt")
    stream_landing_to_typed(spark, landing_dir, zones).awaitTermination()
    assert collect_campus_rows(ingest.loading_report(spark, zones)) == bag(
        [
            ("01", "reg_eot_2024_1_01_v1.txt", 2, 1, 2),
            ("02", "reg_3wk_2024_1_02_v1.txt", 0, 0, None),
        ]
    )
