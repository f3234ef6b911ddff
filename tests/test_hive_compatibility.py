"""Test that data files and table definitions are compatible with Spark's bundled Hive support."""

import random
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from lakewarden import Column, TableSpec
from lakewarden.operators import catalog
from lakewarden.sources.containers import hive_session, build_storage_clause
from lakewarden.sources.tables import read_table, write_table
from lakewarden.spec import DELIMITED_SERDE
from tests.helpers import bag, create_df, write_file


@pytest.fixture
def hive(spark):
    yield hive_session(spark)
    assert SparkSession.builder.getOrCreate() is spark


@pytest.mark.parametrize(
    "types, marks",
    [
        (["string"] * 3, {}),
        (["string"] * 3, {"escape.delim": "\\", "serialization.null.format": "a"}),
        (
            ["array<string>", "map<string,string>"],
            {"colelction.delim": ",", "mapkey.delim": ":"},
        ),
    ],
    ids=["plain", "escaped", "nested"],
)
def test_delimited_text_parsing_matches_hive(spark, hive, tmp_path, types, marks):
    rng = random.Random(13)
    tokens = ["|", "|", ",", ":", "\\", "a", "b", " ", '"', "é"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    write_file(tmp_path / "lines.txt", *lines, r"\N|\N", r"a,\N|k:\N")
    columns = tuple(Column(f"c{i}", data_type) for i, data_type in enumerate(types))
    spec = TableSpec("t", columns, serde=DELIMITED_SERDE).at(tmp_path)
    spec = replace(spec, serde_properties={"field.delim": "|", **marks})
    table_name = f"text_{uuid.uuid4().hex}"
    hive.sql(
        f"CREATE TABLE {table_name} ({spec.schema}) {build_storage_clause(spec)} LOCATION '{tmp_path}'"
    )
    assert bag(read_table(spark, spec)) == bag(hive.table(table_name))


@pytest.mark.parametrize("stored_as", ["rcfile", "sequencefile", "parquet", "textfile"])
def test_redeploy_recreates_hive_table_only_when_changed(
    spark, hive, tmp_path, stored_as
):
    spec = TableSpec(
        "t", (Column("name", "varchar(5)"),), (Column("site"),), stored_as=stored_as
    )
    spec = spec.at(tmp_path / "t")
    write_table(create_df(spark, [("Ada", "01")], spec.schema), spec)
    database = catalog.create_database(
        hive, f"of_{stored_as}", "dev", str(tmp_path / "database")
    )
    evolved_spec = replace(spec, columns=(*spec.columns, Column("age", "int")))
    results = [
        catalog.redeploy_tables(hive, [s], database).first()
        for s in (spec, spec, evolved_spec)
    ]
    assert [result.action for result in results] == ["create", "unchanged", "recreate"]
    assert bag(hive.table(f"{database}.t")) == bag([("Ada", None, "01")])


def test_repeated_reads_reuse_table_definition_and_return_new_rows(
    spark, hive, tmp_path
):
    spec = TableSpec(
        "t", (Column("n"),), (Column("site"),), str(tmp_path / "t"), "rcfile"
    )
    table_listings = []
    for count in (1, 2):
        write_table(create_df(spark, [("x", str(count))], spec.schema), spec)
        assert read_table(spark, spec).count() == count
        table_listings.append(bag(hive.sql("SHOW TABLES IN default")))
    assert table_listings[0] == table_listings[1]
