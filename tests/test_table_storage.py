import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from lakewarden import Column, TableSpec
from lakewarden.operators.catalog import describe_table
from lakewarden.plans import tables as jobs
from lakewarden.session import session_settings
from lakewarden.sources.tables import (
    convert_format,
    read_table,
    replacing_partitions,
    write_bucketed,
    write_table,
)
from lakewarden.sources.versioned import VersionedTable
from lakewarden.spec import CSV_SERDE
from lakewarden.storage import new_scratch_path
from tests.helpers import bag, get_file_mtimes, create_df, get_physical_plan

NOTES_SPEC = TableSpec(
    "notes",
    (
        Column("note", "varchar(99)"),
        Column("year", "tinyint"),
        Column("units", "decimal(4, 1)"),
    ),
    (Column("site"),),
    stored_as="PARQUET",
)
ESCAPE_PROPERTIES = {"escape.delim": "\\", "serialization.escape.crlf": "true"}


def generate_edge_case_texts(count):
    rng = random.Random(3)
    tokens = [
        "\\",
        "|",
        "\n",
        "\r",
        "n",
        "N",
        "r",
        '"',
        " ",
        "é𠮷",
        "\x01",
        ",",
        ":",
        "$0",
    ]
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(count)
    ]
    return ["\ufeff", "\ufeff", None, "", "\\N", "007", *random_texts]


def create_notes_df(spark, *rows):
    return create_df(
        spark, [(note, 1, None, site) for note, site in rows], NOTES_SPEC.schema
    )


@pytest.mark.parametrize(
    "stored_as, codec, magic",
    [
        (None, "gzip", b"\x1f\x8b"),
        ("textfile", "NONE", b""),
        ("orc", "ZLIB", b"ORC"),
        ("parquet", "SNAPPY", b"PAR1"),
        ("avro", "deflate", b"Obj"),
        ("sequencefile", "snappy", b"SEQ"),
        ("rcfile", "none", b"RCF"),
    ],
)
def test_every_format_round_trips(spark, tmp_path, stored_as, codec, magic):
    rows = [
        (text, n % 100 - 50, Decimal(n) / 10 if n % 3 else None, f"0{n % 2}")
        for n, text in enumerate(generate_edge_case_texts(600))
    ]
    source = NOTES_SPEC.at(tmp_path / "source")
    write_table(create_df(spark, rows, NOTES_SPEC.schema), source)
    target = replace(
        NOTES_SPEC, stored_as=stored_as, properties={"write.compression": codec}
    )
    target = replace(
        target, serde_properties=ESCAPE_PROPERTIES if target.is_text else {}
    )
    convert_format(spark, source, target.at(tmp_path / "copy"))
    converted_df = read_table(spark, target.at(tmp_path / "copy"))
    assert converted_df.sparkSession is spark
    assert converted_df.dtypes == read_table(spark, source).dtypes
    assert bag(converted_df) == bag(rows)
    files = get_file_mtimes(tmp_path / "copy")
    assert files and all(Path(file).read_bytes().startswith(magic) for file in files)


def test_text_format_round_trips_arrays_and_maps(spark, tmp_path):
    texts = generate_edge_case_texts(300)
    rows = [([a, b], {b or "": a}) for a, b in zip(texts, texts[1:], strict=False)]
    rows += [(None, None), ([], {})]
    nested_columns = (
        Column("items", "array<string>"),
        Column("entries", "map<string,string>"),
    )
    serde_properties = {
        **ESCAPE_PROPERTIES,
        "colelction.delim": ",",
        "mapkey.delim": ":",
    }
    spec = TableSpec("nested", nested_columns, serde_properties=serde_properties).at(
        tmp_path / "t"
    )
    write_table(create_df(spark, rows, spec.schema), spec)
    assert bag(read_table(spark, spec)) == bag(rows)


def test_csv_round_trips_quotes_and_spaces(spark, tmp_path):
    spec = replace(NOTES_SPEC, stored_as=None, serde=CSV_SERDE).at(tmp_path / "t")
    source_df = create_notes_df(spark, (' a,"b" ', "x"), (None, "x"), ("\\", "y"))
    write_table(source_df, spec)
    assert bag(read_table(spark, spec)) == bag(source_df)


@pytest.mark.parametrize(
    "serde, text", [(None, "a|b"), (None, "a\nb"), (None, "\\N"), (CSV_SERDE, "a\nb")]
)
def test_text_write_rejects_values_that_cannot_round_trip(spark, tmp_path, serde, text):
    spec = replace(NOTES_SPEC, stored_as=None, serde=serde).at(tmp_path / "t")
    with pytest.raises(Exception, match="cannot be written"):
        write_table(create_notes_df(spark, (text, "x")), spec)


def test_conversion_never_overwrites_source(spark, tmp_path):
    source = NOTES_SPEC.unpartitioned().at(tmp_path / "t")
    write_table(create_notes_df(spark, ("kept", "01")), source)
    for target_path in (tmp_path / "t", tmp_path):
        with pytest.raises(ValueError, match="its own source"):
            convert_format(
                spark, source, replace(source, stored_as="orc").at(target_path)
            )
    assert read_table(spark, source).count() == 1


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_table(
            create_notes_df(spark),
            replace(NOTES_SPEC, stored_as="parqet").at(tmp_path / "t"),
        )


@pytest.mark.parametrize(
    "stored_as, folder",
    [("parquet", "odd [name]"), ("textfile", "odd {name}"), ("rcfile", "t")],
)
def test_write_overwrites_only_partitions_in_batch(spark, tmp_path, stored_as, folder):
    spec = replace(NOTES_SPEC, stored_as=stored_as).at(tmp_path / folder)
    write_table(create_notes_df(spark, ("old", "01"), ("old", "02")), spec)
    mtimes_before = get_file_mtimes(Path(spec.location) / "site=01")
    for _ in range(2):
        write_table(create_notes_df(spark, ("new", "02"), ("new", "a/b=c")), spec)
    stored_df = read_table(spark, spec).select("note", "site")
    assert bag(stored_df) == bag([("old", "01"), ("new", "02"), ("new", "a/b=c")])
    assert get_file_mtimes(Path(spec.location) / "site=01") == mtimes_before


@pytest.mark.parametrize("site", [None, ""])
def test_missing_partition_value_fails_entire_write(spark, tmp_path, site):
    spec = NOTES_SPEC.at(tmp_path / "t")
    write_table(create_notes_df(spark, ("old", "01")), spec)
    with pytest.raises(Exception, match="partition value is null or empty"):
        write_table(create_notes_df(spark, ("new", "01"), ("new", site)), spec)
    assert bag(read_table(spark, spec).select("note")) == bag([("old",)])


def test_partition_values_are_validated_only_for_written_rows(spark, tmp_path):
    spec = NOTES_SPEC.at(tmp_path / "t")
    join_keys_df = create_df(spark, [("kept",)], "note string")
    write_table(
        create_notes_df(spark, ("kept", "01"), ("dropped", None)).join(
            join_keys_df, "note"
        ),
        spec,
    )
    assert read_table(spark, spec).count() == 1


def test_replaced_partition_without_new_rows_is_cleared(spark, tmp_path):
    spec = NOTES_SPEC.at(tmp_path / "t")
    write_table(
        create_notes_df(spark, ("old", "1"), ("old", "2:2"), ("old", "3")), spec
    )
    with replacing_partitions(
        spark, spec, [{"site": site} for site in ("1", "2:2", "4")]
    ):
        write_table(create_notes_df(spark, ("new", "1")), spec)
    assert bag(read_table(spark, spec).select("note", "site")) == bag(
        [("new", "1"), ("old", "3")]
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    site_expr = "IF(id % 3 = 0, 'hot', string(id % 20)) AS site"
    skewed_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "sha2(string(id), 256) AS note", site_expr
    )
    skewed_df.write.parquet(str(tmp_path / "source"))
    spec = replace(NOTES_SPEC, columns=NOTES_SPEC.columns[:1]).at(tmp_path / "t")
    write_table(spark.read.parquet(str(tmp_path / "source")), spec)
    assert len(get_file_mtimes(tmp_path / "t" / "site=hot")) > 1


def test_scan_pushes_down_filters_and_prunes_partitions_and_columns(spark, tmp_path):
    spec = NOTES_SPEC.at(tmp_path / "t")
    write_table(create_notes_df(spark, ("a", "01"), ("b", "02")), spec)
    plan = get_physical_plan(
        read_table(spark, spec, "site = '01'").filter("year > 0").select("year")
    )
    assert "PartitionFilters: [isnotnull(site" in plan
    assert "GreaterThan(year,0)" in plan
    assert "ReadSchema: struct<year:tinyint>" in plan


def test_bucketed_tables_join_without_shuffle(spark, tmp_path, database):
    spec = replace(NOTES_SPEC.unpartitioned(), bucket_columns=("note",), num_buckets=4)
    notes_df = create_notes_df(spark, ("a", "1"), ("b", "1"), (None, "2"))
    left_df, right_df = (
        write_bucketed(notes_df, replace(spec, name=name).at(tmp_path / name), database)
        for name in ("one", "two")
    )
    catalog_spec = describe_table(spark, database, "one")
    assert (catalog_spec.bucket_columns, catalog_spec.num_buckets) == (("note",), 4)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(left_df.join(right_df, "note"))


def test_bucket_file_count_is_independent_of_input_partitions(
    spark, tmp_path, database
):
    spec = TableSpec("t", (Column("id", "bigint"),), (), str(tmp_path / "t"), "parquet")
    spec = replace(spec, bucket_columns=("id",), num_buckets=4)
    write_bucketed(spark.range(0, 2000, 1, 20), spec, database)
    assert len(get_file_mtimes(spec.location)) == 4


def test_each_student_is_in_same_bucket_in_both_tables(spark, data_dir, duck):
    report = jobs.write_bucketed(spark, data_dir).collect()
    expected = duck.sql(
        """SELECT identification_number, count(*) FILTER (record_type = '3WK'),
                  count(*) FILTER (record_type = 'EOT')
           FROM (SELECT * FROM reg_3wk UNION ALL BY NAME SELECT * FROM reg_eot) GROUP BY ALL"""
    )
    assert bag(row[:3] for row in report) == bag(expected.fetchall())
    assert {row.bucket_no for row in report} == set(range(16))


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "state")
    assert versioned_table.read() is None
    versioned_table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        versioned_table.publish(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id")
        )
    assert versioned_table.read().count() == 3
    versioned_table.publish(versioned_table.read().filter("id > 0"))
    assert versioned_table.read().count() == 2


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
