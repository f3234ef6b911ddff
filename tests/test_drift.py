import pytest

from lakewarden import Lake
from lakewarden.operators import drift
from lakewarden.spec import DELIMITED_SERDE, INPUT_FORMAT_CLASSES
from tests.helpers import bag, columns, properties, table

DECLARED_TABLE = {
    "db_name": "db",
    "column_defs": columns("a", "b"),
    "location": "lake://x",
}
DEPLOYED_TABLE = {
    **DECLARED_TABLE,
    "table_type": "EXTERNAL_TABLE",
    "serde": DELIMITED_SERDE,
    "input_format": INPUT_FORMAT_CLASSES["textfile"],
}
DEFAULT_FORMAT_PROPERTY = ("serialization.format", "1")


def single_column_override(name, type_name, comment=None):
    return {"column_defs": [{"name": name, "type": type_name, "comment": comment}]}


def serde(*pairs, style=None, **overrides):
    return {"row_format": style, "serde_properties": properties(*pairs), **overrides}


def properties_override(*pairs):
    return {"properties": properties(*pairs)}


# Each case is (declared overrides, deployed overrides, expected action or, for a recreate, aspect).
DRIFT_CASES = {
    "same": ({}, {}, "unchanged"),
    "cosmetic": (
        single_column_override("A", "DECIMAL(4, 1)", "Two  words"),
        single_column_override("a", "decimal(4,1)", "two words"),
        "unchanged",
    ),
    "swapped": ({"column_defs": columns("b", "a")}, {}, "columns"),
    "repeated_name": ({"column_defs": columns("a", "b", "A")}, {}, "unchanged"),
    "null_and_empty_list": ({"partition_keys": []}, {}, "unchanged"),
    "empty_comment": (
        single_column_override("a", "int", ""),
        single_column_override("a", "int"),
        "columns",
    ),
    "first_aspect_wins": ({"table_comment": "x", "location": "y"}, {}, "comment"),
    "last_comment": (
        {"table_comment": "B"},
        properties_override(("comment", "a"), ("COMMENT", "b")),
        "unchanged",
    ),
    "partitioned": ({"partition_keys": columns("k")}, {}, "partition_keys"),
    "count_without_buckets": ({"num_buckets": 4}, {"num_buckets": -1}, "unchanged"),
    "buckets": (
        {"bucket_columns": ["a"], "num_buckets": 4},
        {"bucket_columns": ["A"]},
        "bucketing",
    ),
    "foreign_serde": ({}, {"serde": "com.example.Serde"}, "row_format"),
    "no_serde": ({}, {"serde": None}, "row_format"),
    "undeclared_delimiter": ({}, serde(("line.delim", "\n")), "row_format"),
    "serde_alone": (
        serde(style="serde", serde=DELIMITED_SERDE.upper()),
        serde(("x", "y")),
        "unchanged",
    ),
    "serde_default": (
        serde(("X", "Y"), style="serde", serde=DELIMITED_SERDE),
        serde(("x", "y"), DEFAULT_FORMAT_PROPERTY),
        "unchanged",
    ),
    "serde_property": (
        serde(("x", "y"), style="serde", serde=DELIMITED_SERDE),
        {},
        "row_format",
    ),
    "bare_delimited": (
        serde(style="delimited"),
        serde(DEFAULT_FORMAT_PROPERTY),
        "unchanged",
    ),
    "bare_without_default": (serde(style="delimited"), {}, "row_format"),
    "pipe_is_default": (
        serde(("field.delim", "|"), style="delimited"),
        serde(DEFAULT_FORMAT_PROPERTY),
        "unchanged",
    ),
    "escaped_pipe_is_not": (
        serde(("field.delim", "|"), ("escape.delim", "\\"), style="delimited"),
        serde(DEFAULT_FORMAT_PROPERTY, ("escape.delim", "\\")),
        "row_format",
    ),
    "removed_delimiter": (
        serde(("field.delim", ","), style="delimited"),
        serde(("field.delim", ","), ("mapkey.delim", ":")),
        "row_format",
    ),
    "both_spellings_and_upper_case_marker": (
        serde(
            ("collection.delim", ","),
            ("serialization.null.format", "NA"),
            style="delimited",
        ),
        serde(("colelction.delim", ","), ("serialization.null.format", "NA")),
        "unchanged",
    ),
    "short_name": (
        {"stored_as": "Orc"},
        {"input_format": INPUT_FORMAT_CLASSES["orc"]},
        "unchanged",
    ),
    "other_format": ({"stored_as": "orc"}, {}, "file_format"),
    "unknown_format": ({"stored_as": "parqet"}, {}, "error"),
    "input_class_alone": (
        {"input_format": INPUT_FORMAT_CLASSES["textfile"]},
        {"output_format": "x"},
        "unchanged",
    ),
    "output_class": ({"output_format": "y"}, {"output_format": "x"}, "file_format"),
    "location_case": ({"location": "LAKE://X"}, {}, "unchanged"),
    "trailing_slash": ({"location": "lake://x/"}, {}, "location"),
    "no_location": ({"location": None}, {"location": None}, "error"),
    "catalog_property": (
        {},
        properties_override(("transient_lastDdlTime", "1")),
        "unchanged",
    ),
    "projection": (
        properties_override(("Projection.enabled", "true")),
        {},
        "properties",
    ),
    "view": ({"column_defs": []}, {"table_type": "VIRTUAL_VIEW"}, "replace_view"),
    "other_case_of_name": ({}, {"table_name": "OTHER_CASE_OF_NAME"}, "create"),
}


def create_drift_inputs(spark, cases):
    declared = [
        {**DECLARED_TABLE, "table_name": name, **case[0]}
        for name, case in cases.items()
    ]
    deployed = [
        {**DEPLOYED_TABLE, "table_name": name, **case[1]}
        for name, case in cases.items()
    ]
    return table(spark, "declared_tables", declared * 2), table(
        spark, "catalog_tables", deployed
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = drift.classify_table_drift(
        *create_drift_inputs(spark, DRIFT_CASES)
    ).collect()
    assert len(rows) == len(DRIFT_CASES)
    return {
        row.table_name: row.aspect if row.action == "recreate" else row.action
        for row in rows
    }


@pytest.mark.parametrize("name", DRIFT_CASES)
def test_classifies_table_drift(verdicts, name):
    assert verdicts[name] == DRIFT_CASES[name][2]


def test_diff_columns_reports_multiple_changes_per_column(spark):
    declared = {
        "column_defs": [
            *columns("new"),
            {"name": "A", "type": "INT", "comment": "Note"},
        ]
    }
    diff_df = drift.diff_columns(*create_drift_inputs(spark, {"t": (declared, {})}))
    assert bag(row[3:] for row in diff_df.collect()) == bag(
        [
            ("new", "added", "string", None),
            ("b", "dropped", None, "string"),
            ("a", "retyped", "int", "string"),
            ("a", "recommented", "note", None),
            ("a", "moved", "2", "1"),
        ]
    )


def test_no_drift_after_deploying_declared_tables(spark, data_dir):
    declared_df = (
        Lake(spark, data_dir)
        .table("declared_tables")
        .unionByName(create_drift_inputs(spark, DRIFT_CASES)[0])
    )
    drift_df = drift.classify_table_drift(
        declared_df, drift.to_catalog_rows(declared_df)
    )
    expected = {("unchanged", None), ("replace_view", None), ("error", "location")}
    assert set(bag(drift_df.select("action", "aspect"))) == expected
