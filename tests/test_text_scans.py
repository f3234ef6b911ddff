import csv
import io
import random
from dataclasses import replace

import pytest

from lakewarden import Column, TableSpec
from lakewarden.plans import scans
from lakewarden.session import session_settings
from lakewarden.sources.tables import read_table
from lakewarden.spec import CSV_SERDE
from tests.helpers import bag, get_physical_plan, get_shuffle_row_counts, write_file

THREE_COLUMN_SPEC = TableSpec("three", (Column("a"), Column("b"), Column("c")))
NESTED_SPEC = TableSpec(
    "nested",
    (Column("items", "array<string>"), Column("entries", "map<string,string>")),
    serde_properties={"collection.delim": ",", "mapkey.delim": ":"},
)


def write_and_read_table(spark, tmp_path, spec, *lines):
    write_file(tmp_path / "t" / "lines.txt", *lines)
    return read_table(spark, spec.at(tmp_path / "t"))


def test_delimited_text_preserves_field_values(spark, tmp_path):
    cases = {
        r"a||\N": ("a", "", None),
        '"x|y"|z': ('"x', 'y"', "z"),
        "short": ("short", None, None),
        "1|2|3|4": ("1", "2", "3"),
        "": ("", None, None),
        " p | q |r": (" p ", " q ", "r"),
        r"\N |é𠮷|\n": (r"\N ", "é𠮷", r"\n"),
    }
    assert bag(write_and_read_table(spark, tmp_path, THREE_COLUMN_SPEC, *cases)) == bag(
        cases.values()
    )


@pytest.mark.parametrize("separator", [",", "\t", "\x01", "$", "]", "^", "§"])
def test_field_delimiter_can_be_any_character(spark, tmp_path, separator):
    spec = replace(
        THREE_COLUMN_SPEC,
        serde_properties={"FIELD.DELIM": separator, "escape.delim": "~"},
    )
    line = separator.join(["a", f"b~{separator}b", "c|c"])
    assert bag(write_and_read_table(spark, tmp_path, spec, line)) == bag(
        [("a", f"b{separator}b", "c|c")]
    )


def test_custom_line_terminator(spark, tmp_path):
    spec = replace(THREE_COLUMN_SPEC, serde_properties={"line.delim": ";"})
    expected = [("a", "b\nb", None), ("c\n", None, None)]
    assert bag(write_and_read_table(spark, tmp_path, spec, "a|b\nb;c")) == bag(expected)


def read_escaped(line):
    fields = []
    raw = ""
    unescaped = ""
    chars = iter(line)
    for char in chars:
        if char == "|":
            fields.append(None if raw == "NULL" else unescaped)
            raw = unescaped = ""
        else:
            escaped_char = next(chars, "") if char == "\\" else ""
            raw = raw + char + escaped_char
            unescaped = unescaped + (escaped_char or char)
    return [*fields, None if raw == "NULL" else unescaped, None, None][:3]


def test_escape_handling_matches_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["\\", "\\", "|", "|", "NULL", "null", "n", " ", "𠮷", "\u2028", "$1"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    lines.append("x\\|" * 20_000)
    serde_properties = {"escape.delim": "\\", "serialization.null.format": "NULL"}
    actual_df = write_and_read_table(
        spark,
        tmp_path,
        replace(THREE_COLUMN_SPEC, serde_properties=serde_properties),
        *lines,
    )
    assert bag(actual_df) == bag(map(read_escaped, lines))


def test_parses_arrays_and_maps(spark, tmp_path):
    cases = {
        "a,b|k:1,K:2": (["a", "b"], {"k": "1", "K": "2"}),
        "|": ([], {}),
        r"\N|\N": (None, None),
        "a": (["a"], None),
        r",\N,|k:1,k:2,bare,t:1:2,n:\N,,e:": (
            ["", None, ""],
            {"k": "1", "bare": None, "t": "1:2", "n": None, "": None, "e": ""},
        ),
        r"x|\N:1,𠮷:2|extra": (["x"], {r"\N": "1", "𠮷": "2"}),
    }
    assert bag(write_and_read_table(spark, tmp_path, NESTED_SPEC, *cases)) == bag(
        cases.values()
    )


def test_text_columns_are_cast_to_declared_types(spark, tmp_path):
    spec = replace(
        NESTED_SPEC, columns=(Column("n", "int"), Column("ns", "array<int>"))
    )
    assert bag(write_and_read_table(spark, tmp_path, spec, "7|1,2", "x|")) == bag(
        [(7, [1, 2]), (None, [])]
    )


def test_csv_parses_stdlib_writer_output(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', ",", " ", "\\", "|", "a", "é", "#", "\t", "\uffff"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices([2, 3, 4], k=3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows[:1500])
    csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
        rows[1500:]
    )
    spec = replace(
        THREE_COLUMN_SPEC, serde=CSV_SERDE, properties={"skip.header.line.count": "1"}
    )
    actual_df = write_and_read_table(
        spark, tmp_path, spec, "", *buffer.getvalue().splitlines(), "", "   "
    )
    assert bag(actual_df) == bag(
        [field or None for field in [*row, ""][:3]] for row in rows
    )


def test_csv_uses_serde_properties_and_tolerates_unclosed_quotes(spark, tmp_path):
    serde_properties = {"separatorChar": ";", "quoteChar": "'", "escapeChar": "\\"}
    spec = replace(
        THREE_COLUMN_SPEC, serde=CSV_SERDE, serde_properties=serde_properties
    )
    rows = write_and_read_table(
        spark, tmp_path, spec, r"'a;b';'it\'s';c", "'never closed;x", "d;e;f"
    ).collect()
    assert len(rows) == 3
    assert (rows[0], rows[2]) == (("a;b", "it's", "c"), ("d", "e", "f"))


def test_headers_are_skipped_once_per_file_regardless_of_split_size(spark, tmp_path):
    data_lines = [f"{n}|x" for n in range(2000)] + ["banner", ""]
    write_file(tmp_path / "large.txt", "banner", "", "a|b|c", *data_lines)
    write_file(tmp_path / "short.txt", "banner", "")
    write_file(tmp_path / "small.txt", "", "", "", "only")
    spec = replace(THREE_COLUMN_SPEC, properties={"skip.header.line.count": "3"}).at(
        tmp_path
    )
    for split_bytes in ("512", "128m"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            actual = bag(read_table(spark, spec).select("a"))
        assert actual == bag([line.split("|")[0]] for line in [*data_lines, "only"])


def test_header_longer_than_input_split_counts_as_one_line(spark, tmp_path):
    lines = ["x" * 5000, "twice", "twice", "data", "twice"]
    spec = replace(THREE_COLUMN_SPEC, properties={"skip.header.line.count": "3"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert bag(
            write_and_read_table(spark, tmp_path, spec, *lines).select("a")
        ) == bag([("data",), ("twice",)])


def test_skipping_headers_shuffles_only_leading_lines(spark, tmp_path):
    spec = replace(THREE_COLUMN_SPEC, properties={"skip.header.line.count": "2"})
    df = write_and_read_table(spark, tmp_path, spec, *map(str, range(5000)))
    assert len(df.collect()) == 4998
    assert 0 < max(get_shuffle_row_counts(df)) <= 2


def test_partition_values_remain_strings_and_support_pruning(spark, tmp_path):
    write_file(tmp_path / "site=01" / "f.txt", "a|b|c")
    write_file(tmp_path / "site=02" / "f.txt", "d|e|f")
    spec = replace(THREE_COLUMN_SPEC, partition_keys=(Column("site"),)).at(tmp_path)
    filtered_df = read_table(spark, spec).filter("site = '01' AND a < b AND b < c")
    plan = get_physical_plan(filtered_df)
    assert bag(filtered_df) == bag([("a", "b", "c", "01")])
    assert "PartitionFilters: [isnotnull(site" in plan
    assert plan.count("split(") == 1


def test_each_scan_reads_only_its_own_feed_from_landing_zone(spark, tmp_path):
    write_file(tmp_path / "a b.csv", "header", '3,01,7,24,1,"Doe, ""Jo"""')
    write_file(tmp_path / "a.esc", r"3|01|NULL|24|1|Doe\|Jo")
    write_file(tmp_path / "a.lst", "7|001,002|upper:4.0")
    write_file(tmp_path / "file_name=a.hdr" / "part-9", "", "banner")
    write_file(tmp_path / "file_name=a.hdr" / "part-10", "header", "E|01|8")
    write_file(tmp_path / "file_name=a.hdr" / "part-11", "E|01|9")
    assert scans.scan_csv(spark, tmp_path).first()[:3] == ("a b.csv", "7", 'Doe, "Jo"')
    assert scans.scan_delimited_escaped(spark, tmp_path).first()[:3] == (
        "a.esc",
        None,
        "Doe|Jo",
    )
    expected_nested_row = ("a.lst", "7", 2, "001", "002", 1, None, "4.0", None)
    assert bag(scans.scan_delimited_nested(spark, tmp_path)) == bag(
        [expected_nested_row]
    )
    students_df = scans.scan_skip_header(spark, tmp_path, ["identification_number"])
    assert bag(students_df) == bag([("a.hdr", "8"), ("a.hdr", "9")])
