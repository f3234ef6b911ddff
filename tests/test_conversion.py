import random
import re
from dataclasses import replace
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from lakewarden import Column, Feed, TableSpec
from lakewarden.operators.conform import (
    cast_columns,
    conform_columns,
    line_violations,
    parse_typed_rows,
)
from lakewarden.registrations import END_OF_TERM, FEEDS, THIRD_WEEK
from tests.helpers import bag, create_df

TYPED_SPEC = TableSpec(
    "typed",
    (
        Column("code", "varchar(2)"),
        Column("year", "tinyint"),
        Column("fee", "int"),
        Column("units", "decimal(3,1)"),
    ),
)
RAW_SPEC = TableSpec(
    "raw", tuple(Column(name) for name in ["kind", *TYPED_SPEC.column_names])
)


def reference_convert(text, type_name):
    """Return (typed value, violation) using a pure-Python reference of the casting rules."""
    text = (text or "").strip(" ")
    if not text:
        return None, None
    if type_name.startswith("varchar"):
        return (text, None) if len(text) <= 2 else (None, "too_long")
    is_decimal = type_name.startswith("decimal")
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)" if is_decimal else r"[+-]?\d+", text, re.ASCII
    ):
        return None, "not_a_number"
    number = Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP, Context(prec=999))
    limit = {"tinyint": 2**7, "int": 2**31}.get(type_name)
    in_range = abs(number) < 100 if is_decimal else -limit <= number < limit
    return (number, None) if in_range else (None, "out_of_range")


@pytest.mark.parametrize("marks", [{}, {"escape.delim": "~"}], ids=["plain", "escaped"])
def test_conversion_matches_reference_implementation(spark, marks):
    feed = Feed("mixed", "", {}, replace(RAW_SPEC, serde_properties=marks), TYPED_SPEC)
    rng = random.Random(4)
    edge_cases = """99.95 99.94 -99.95 12.35 -0.05 -0.04 7. .5 . + 1e2 1_0 1.5 127 128 -128 -129 0155
        2147483647 2147483648 -2147483648 \\N N/A 𠮷𠮷 𠮷𠮷𠮷 ٣ 1d 0x1 NaN""".split()
    edge_cases += [
        "",
        "  ",
        " 19 ",
        "\t1",
        "1\u00a0",
        "1 2",
        " \\N",
        "0" * 60 + "1",
        "0." + "4" * 60,
    ]
    edge_cases += ["9" * 60, "\\N ", " 𠮷 "]

    def generate_field():
        if rng.random() < 0.25:
            return rng.choice(edge_cases)
        return "".join(rng.choices("0199.", k=rng.randrange(5)))

    lines = [
        "|".join(generate_field() for _ in range(rng.choice([3, 5, 5, 5, 6])))
        for _ in range(6000)
    ]
    lines += ["|".join([edge_case] * 5) for edge_case in edge_cases]
    expected_rows, expected_violations = [], []
    for line in lines:
        raw_values = [
            None if text == "\\N" else text for text in line.split("|")[1:]
        ] + [None] * 4
        pairs = list(zip(raw_values, TYPED_SPEC.columns, strict=False))
        expected_rows.append(
            [reference_convert(text, column.type)[0] for text, column in pairs]
        )
        expected_violations += [
            (c.name, reference_convert(t, c.type)[1], t)
            for t, c in pairs
            if reference_convert(t, c.type)[1]
        ]
    lines_df = create_df(spark, [(line,) for line in lines], "line string")
    assert bag(parse_typed_rows(lines_df, feed)) == bag(expected_rows)
    assert bag(lines_df.selectExpr(f"inline({line_violations(feed)})")) == bag(
        expected_violations
    )


def test_cast_columns_on_error_modes(spark):
    schema = "code string, year string, fee string, units string"
    raw_df = create_df(
        spark, [("ok", "24", None, " "), ("long", "2024", "5", "1")], schema
    )
    valid_row = ("ok", 24, None, None)
    invalid_row = (None, None, 5, Decimal(1))
    assert bag(cast_columns(raw_df, TYPED_SPEC)) == bag([valid_row, invalid_row])
    assert bag(cast_columns(raw_df, TYPED_SPEC, "reject")) == bag(
        [(*valid_row, []), (*invalid_row, ["code", "year"])]
    )
    assert bag(cast_columns(raw_df.filter("code = 'ok'"), TYPED_SPEC, "fail")) == bag(
        [valid_row]
    )
    with pytest.raises(Exception, match="bad values in code, year"):
        cast_columns(raw_df, TYPED_SPEC, "fail").select("fee").collect()
    with pytest.raises(ValueError, match="on_error"):
        cast_columns(raw_df, TYPED_SPEC, "truncate")


def test_cast_columns_supports_date_type(spark):
    spec = TableSpec("t", (Column("day", "date"),))
    raw_df = create_df(spark, [("2024-02-30",), (" 2024-02-29 ",)], "day string")
    converted_df = cast_columns(raw_df, spec, "reject").selectExpr(
        "string(day)", "failed_columns"
    )
    assert bag(converted_df) == bag([(None, ["day"]), ("2024-02-29", [])])


def test_conform_columns_renames_reorders_and_drops(spark):
    raw_df = create_df(
        spark, [("x", " 1 ", "a")], "dropped string, old string, code string"
    )
    spec = TableSpec("t", (Column("code"), Column("new", "int")))
    conformed_df = conform_columns(raw_df, spec, {"old": "new"})
    assert conformed_df.first().asDict() == {"code": "a", "new": " 1 "}
    with pytest.raises(ValueError, match="no source for the columns new"):
        conform_columns(raw_df, spec, {})


def test_registration_schemas_match_stored_tables(spark, data_dir):
    assert (len(THIRD_WEEK.raw.columns), len(END_OF_TERM.raw.columns)) == (135, 136)
    for feed in FEEDS:
        stored_df = spark.read.parquet(f"{data_dir}/{feed.typed.name}.parquet")
        assert stored_df.dtypes == [
            (c.name, c.value_type) for c in feed.typed.all_columns
        ]
