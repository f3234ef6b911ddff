from dataclasses import replace

import pytest

from lakewarden import Column, TableSpec
from lakewarden.operators import catalog
from lakewarden.plans.tables import publish_view, query_tables, register_tables
from lakewarden.sources.tables import write_table
from lakewarden.spec import CSV_SERDE
from tests.helpers import bag, get_file_mtimes, create_df, get_physical_plan, write_file

PEOPLE_SPEC = TableSpec(
    "people",
    (Column("name", "varchar(5)", "the person's name"), Column("age", "tinyint")),
    (Column("site"),),
    stored_as="parquet",
    comment="Who -- and where",
    properties={"parquet.compress": "SNAPPY", "storage.location.template": "x/${site}"},
)


def write_sample_table(spark, tmp_path, spec=PEOPLE_SPEC):
    spec = spec.at(tmp_path / "the people")
    write_table(
        create_df(spark, [("Ada", 3, "01"), (None, 4, "0=2")], spec.schema), spec
    )
    return spec


def redeploy(spark, spec, database):
    return tuple(catalog.redeploy_tables(spark, [spec], database).first()[1:])


def test_register_tables_reports_live_catalog_and_is_idempotent(
    spark, tmp_path, database
):
    spec = write_sample_table(spark, tmp_path)
    original_mtimes = get_file_mtimes(spec.location)
    for _ in range(2):
        assert bag(register_tables(spark, [spec], database, "qa")) == bag(
            [
                ("people", "name", 1, "varchar(5)", False, 1),
                ("people", "age", 2, "tinyint", False, 2),
                ("people", "site", 3, "string", True, 2),
            ]
        )
    assert spark.catalog.tableExists(f"{database}_qa.people")
    assert get_file_mtimes(spec.location) == original_mtimes


def test_unknown_environment_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown environment"):
        catalog.create_database(spark, "enroll", "staging")


def test_recover_partitions_registers_only_new_partitions(spark, tmp_path, database):
    spec = write_sample_table(spark, tmp_path)
    table_name = catalog.register_table(spark, spec, database)
    write_table(create_df(spark, [("Bo", 5, "a/b")], spec.schema), spec)
    assert spark.table(table_name).count() == 2
    assert bag(catalog.recover_partitions(spark, spec, database)) == bag([("a/b",)])
    assert spark.table(table_name).count() == 3
    assert catalog.recover_partitions(spark, spec, database).count() == 0


@pytest.mark.parametrize("stored_as", ["parquet", "orc", "avro", "textfile"])
def test_table_is_recreated_only_on_schema_drift(spark, tmp_path, database, stored_as):
    spec = write_sample_table(
        spark, tmp_path, replace(PEOPLE_SPEC, stored_as=stored_as)
    )
    original_mtimes = get_file_mtimes(spec.location)
    uppercase_spec = replace(
        spec, columns=tuple(replace(c, name=c.name.upper()) for c in spec.columns)
    )
    extended_spec = replace(
        spec, columns=(*spec.columns, Column("advisor", "varchar(6)"))
    )
    assert redeploy(spark, spec, database) == ("create", None)
    assert redeploy(spark, uppercase_spec, database) == ("unchanged", None)
    assert redeploy(spark, extended_spec, database) == ("recreate", "columns")
    assert redeploy(spark, extended_spec, database) == ("unchanged", None)
    people_df = spark.table(f"{database}.people")
    assert bag(people_df) == bag([("Ada", 3, None, "01"), (None, 4, None, "0=2")])
    assert get_file_mtimes(spec.location) == original_mtimes


def test_redeploy_detects_each_drift_type_in_live_catalog(spark, tmp_path, database):
    spec = write_sample_table(spark, tmp_path)
    catalog.register_table(spark, spec, database)
    changes = {
        "columns": {
            "columns": (replace(spec.columns[0], type="varchar(6)"), spec.columns[1])
        },
        "comment": {"comment": None},
        "properties": {"properties": {}},
        "location": {"location": str(tmp_path / "elsewhere")},
        "file_format": {"stored_as": "textfile"},
        "row_format": {"serde_properties": {"field.delim": ","}},
    }
    for drift_type, overrides in changes.items():
        spec = replace(spec, **overrides)
        assert redeploy(spark, spec, database) == ("recreate", drift_type)


def test_redeploy_recovers_from_run_interrupted_after_drop(spark, tmp_path, database):
    spec = write_sample_table(spark, tmp_path)
    spark.sql(f"DROP TABLE {catalog.register_table(spark, spec, database)}")
    assert redeploy(spark, spec, database) == ("create", None)
    assert spark.table(f"{database}.people").count() == 2


def test_managed_table_is_never_dropped(spark, tmp_path, database):
    spark.range(3).write.saveAsTable(f"{database}.people")
    with pytest.raises(ValueError, match="not an external table"):
        redeploy(spark, write_sample_table(spark, tmp_path), database)
    assert spark.table(f"{database}.people").count() == 3


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"stored_as": "parqet"}, "unknown format"),
        ({"location": None}, "needs a location"),
        ({"columns": (Column("name", "strnig"),)}, "STRNIG"),
        ({"columns": (Column("name"), Column("NAME"))}, "already exists"),
        ({"columns": (Column("name", "strnig"),), "stored_as": "textfile"}, "STRNIG"),
    ],
)
def test_invalid_spec_leaves_existing_table_intact(
    spark, tmp_path, database, fault, message
):
    spec = write_sample_table(spark, tmp_path)
    table_name = catalog.register_table(spark, spec, database)
    with pytest.raises(Exception, match=message):
        redeploy(spark, replace(spec, **fault), database)
    assert spark.table(table_name).count() == 2
    assert (
        spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").count() == 1
    )


@pytest.mark.parametrize("stored_as", ["parquet", "orc", "avro"])
def test_redeploy_requires_spec_compatible_with_existing_files(
    spark, tmp_path, database, stored_as
):
    spec = write_sample_table(
        spark, tmp_path, replace(PEOPLE_SPEC, stored_as=stored_as)
    )
    table_name = catalog.register_table(spark, spec, database)
    for overrides in ({"columns": (Column("NAME", "int"),)}, {"stored_as": "textfile"}):
        with pytest.raises(ValueError, match="convert its files"):
            redeploy(spark, replace(spec, **overrides), database)
    widened_spec = replace(spec, columns=(Column("name"), Column("age", "bigint")))
    assert redeploy(spark, widened_spec, database) == ("recreate", "columns")
    assert bag(spark.table(table_name)) == bag([("Ada", 3, "01"), (None, 4, "0=2")])


def test_reruns_replace_view_without_adding_catalog_objects(spark, data_dir, database):
    def list_catalog_objects():
        tables_df = spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary")
        return bag(spark.sql("SHOW DATABASES")), bag(tables_df)

    snapshots = []
    for release in (1, 2):
        publish_view(
            spark, data_dir, releases=[f"SELECT {release} AS n"], database=database
        )
        query_tables(spark, data_dir)
        snapshots.append(list_catalog_objects())
    assert snapshots[0] == snapshots[1]
    assert bag(spark.table(f"{database}.registrations")) == bag([(2,)])


def test_registered_csv_table_skips_header_rows(spark, tmp_path, database):
    for site in ("01", "02"):
        write_file(
            tmp_path / "t" / f"site={site}" / "f.csv", "name,age", '"A,a",3', "", "B,4"
        )
    properties = {"skip.header.line.count": "1"}
    spec = replace(
        PEOPLE_SPEC, stored_as=None, serde=CSV_SERDE, properties=properties
    ).at(tmp_path / "t")
    result_df = spark.table(catalog.register_table(spark, spec, database)).filter(
        "site = '02'"
    )
    assert bag(result_df) == bag([("A,a", 3, "02"), ("B", 4, "02")])


def test_views_are_replaced_and_queries_prune_partitions(spark, tmp_path, database):
    catalog.register_table(spark, write_sample_table(spark, tmp_path), database)
    catalog.publish_view(spark, "v", "SELECT name FROM %%DATABASE%%.people", database)
    catalog.publish_view(
        spark, "v", "SELECT age, '--' d, site FROM %%DATABASE%%.people", database
    )
    result_df = catalog.query_database(
        spark, "SELECT * FROM v WHERE site = '01'", database
    )
    assert bag(result_df) == bag([(3, "--", "01")])
    assert "PartitionFilters: [isnotnull(site" in get_physical_plan(result_df)
    assert spark.catalog.currentDatabase() == "default"
