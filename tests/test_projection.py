import datetime

import pytest

from lakewarden import Column, TableSpec
from lakewarden.sources.projection import expand_projected_partitions, scan_projected
from lakewarden.sources.tables import write_table
from tests.helpers import bag, columns, create_df, properties, table, write_file


def make_projected_table(name, location="loc", **partition_keys):
    settings = [("Projection.Enabled", "TRUE")]
    for key, key_settings in partition_keys.items():
        settings += [
            (f"projection.{key}.{setting}", value)
            for setting, value in key_settings.items()
        ]
    return {
        "table_name": name,
        "location": location,
        "partition_keys": columns(*partition_keys),
        "properties": properties(*settings),
    }


def make_hourly_spec(location, date_range):
    settings = {
        "projection.enabled": "true",
        "projection.day.type": "date",
        "projection.day.range": date_range,
        "projection.hour.type": "integer",
        "projection.hour.range": "0,23",
    }
    partition_keys = (Column("day"), Column("hour", "int"))
    return TableSpec(
        "t", (Column("note"),), partition_keys, str(location), properties=settings
    )


def expand_partitions(spark, *tables):
    return expand_projected_partitions(table(spark, "catalog_tables", tables))


def test_expands_cartesian_product_of_partition_values(spark):
    partitions_df = expand_partitions(
        spark,
        make_projected_table(
            "t",
            Site={"type": "enum", "values": "b,a,b"},
            n={"type": "integer", "range": "8,108", "interval": "50", "digits": "2"},
            day={"type": "date", "range": "2024-02-28,2024-03-01"},
        ),
    )
    assert bag(partitions_df.select("folder")) == bag(
        [f"loc/Site={site}/n={n}/day=2024-{day}"]
        for site in "ab"
        for n in ("08", "58", "108")
        for day in ("02-28", "02-29", "03-01")
    )


def test_partition_key_without_values_yields_no_partitions(spark):
    unusable_settings = [
        {},
        {"type": "injected"},
        {"type": "enum"},
        {"type": "integer", "range": "2,1"},
        {"type": "integer", "range": "1"},
        {"type": "integer", "range": "1,2,3"},
        {"type": "integer", "range": "1.5,3"},
        {"type": "integer", "range": "1,3", "interval": "0"},
        {"type": "integer", "range": "1,3", "digits": "two"},
        {"type": "date", "range": "2023-02-29,2023-03-05"},
        {"type": "date", "range": "2023,NOW"},
    ]
    valid_settings = {"type": "integer", "range": "-1,0"}
    tables = [
        make_projected_table(f"t{i}", a=valid_settings, b=settings)
        for i, settings in enumerate(unusable_settings)
    ]
    partitions_df = expand_partitions(
        spark, *tables, make_projected_table("fine", None, a=valid_settings)
    )
    expected = [("fine", "a=-1", None), ("fine", "a=0", None)]
    assert bag(partitions_df.select("table_name", "partition_name", "folder")) == bag(
        expected
    )


def test_large_table_expansion_is_distributed_across_tasks(spark):
    large_range = {"type": "integer", "range": "1,301"}
    partitions_df = expand_partitions(
        spark, make_projected_table("t", a=large_range, b=large_range)
    )
    with_task_id_df = partitions_df.selectExpr(
        "partition_name", "spark_partition_id() AS task"
    )
    assert with_task_id_df.select("partition_name").distinct().count() == 301 * 301
    assert with_task_id_df.select("task").distinct().count() > 1


@pytest.mark.parametrize("stored_as", ["textfile", "parquet", "avro"])
def test_scan_reads_only_projected_partitions(spark, tmp_path, stored_as):
    root = tmp_path / "a b+c%"
    spec = TableSpec(
        "visits",
        (Column("hours", "tinyint"),),
        (Column("site"), Column("day", "date")),
        str(root),
        stored_as,
        properties={
            "projection.enabled": "true",
            "projection.site.type": "enum",
            "projection.site.values": "01,02",
            "projection.day.type": "date",
            "projection.day.range": "2024-01-01,2024-01-31",
            "storage.location.template": f"{root}/${{day}}/s${{site}}/",
        },
    )
    for hours, partition_dir in enumerate(
        ["2024-01-02/s01", "2024-01-09/s02", "2024-02-01/s01"]
    ):
        write_table(
            create_df(spark, [(hours,)], "hours tinyint"),
            spec.one_partition(root / partition_dir),
        )
    # Synthetic corrupt file: a columnar scan would fail on it unless this partition is pruned.
    write_file(root / "2024-01-01" / "s01" / "broken", "99")
    assert bag(scan_projected(spark, spec, "day > '2024-01-01'")) == bag(
        [(0, "01", datetime.date(2024, 1, 2)), (1, "02", datetime.date(2024, 1, 9))]
    )
    empty_df = scan_projected(spark, spec, "day = '2024-01-20'")
    assert (empty_df.columns, empty_df.count()) == (["hours", "site", "day"], 0)


def test_projects_hourly_partitions_over_many_years(spark, tmp_path):
    spec = make_hourly_spec(tmp_path, "2000-01-01,2026-12-31")
    write_file(tmp_path / "day=2026-12-31" / "hour=23" / "f", "last")
    assert bag(scan_projected(spark, spec)) == bag([("last", "2026-12-31", 23)])


def test_existing_partitions_are_read_in_chunks(spark, tmp_path, chunks_of_three):
    for hour in range(10):
        write_file(tmp_path / "day=2024-01-01" / f"hour={hour}" / "f", "x")
    result_df = scan_projected(
        spark, make_hourly_spec(tmp_path, "2024-01-01,2024-01-02")
    )
    assert bag(result_df) == bag(("x", "2024-01-01", hour) for hour in range(10))
