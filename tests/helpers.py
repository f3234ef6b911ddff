"""Test data builders and order-insensitive row comparisons."""

import datetime
import os
from collections import Counter
from pathlib import Path

from lakewarden import Column, Feed, Lake, TableSpec
from lakewarden.frames import create_local_df
from lakewarden.schemas import SOURCE_TABLES

# A minimal feed: files such as visits_north_v1.txt with lines such as "V|0001|2.5".
VISITS_FEED = Feed(
    name="visits",
    file_pattern=r"visits_([a-z0-9]+)_v[0-9]+\.txt",
    partition_values={"site": "$1"},
    raw=TableSpec(
        "visits_raw", (Column("kind"), Column("id"), Column("hours")), (Column("site"),)
    ),
    typed=TableSpec(
        "visits",
        (Column("visitor", "varchar(4)"), Column("hours", "decimal(3,1)")),
        (Column("site"),),
        stored_as="parquet",
    ),
    renames={"id": "visitor"},
)


def bag(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of normalized tuples."""
    collected = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(_normalize_value(tuple(row)) for row in collected)


def assert_matches_sql(df, duck, sql: str) -> None:
    expected = duck.sql(sql)
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result proves nothing"
    assert df.columns == list(expected.columns)
    assert bag(df) == bag(expected_rows)


def table(spark, name: str, rows):
    """Create a source table DataFrame from tuples or dicts. Missing dict keys become null."""
    return create_df(spark, rows, SOURCE_TABLES[name])


def create_df(spark, rows, schema: str):
    cols = create_local_df(spark, [], schema).columns
    records = (
        row if isinstance(row, dict) else dict(zip(cols, row, strict=True))
        for row in rows
    )
    return create_local_df(spark, records, schema)


def create_test_lake(spark, base_dir: Path, **tables) -> Lake:
    """Create a lake containing only the given source tables."""
    lake = Lake(spark, base_dir / "data", base_dir / "work")
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(lake.source_path(name))
    return lake


def run_job(job, lake: Lake, **options):
    return job(lake.spark, lake.data_dir, lake.work_dir, **options)


def make_sheet_rows(
    sheet_id: int, script: str, *lines: str, env: str = "dev"
) -> list[dict]:
    """Build the rows of one sheet, including a header. Sheets are applied in ID order."""
    return [
        {
            "seq": sheet_id * 1000 + line_no,
            "sheet_id": sheet_id,
            "script": script,
            "env": env,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(["HEADER", *lines], start=1)
    ]


def make_registration(student_id, year="2023", term="1", campus="01", **values) -> dict:
    return {
        "identification_number": student_id,
        "year_registered": year,
        "term_registered_code": term,
        "record_type": "EOT",
        "campus_registered_code": campus,
        **values,
    }


def make_permission_record(
    principal: str, permissions=("SELECT",), options=(), **resource
) -> dict:
    return {
        "principal": principal,
        "resource": resource,
        "permissions": list(permissions),
        "permissions_with_grant": list(options),
    }


def make_tag_terms(**values) -> list[dict]:
    return [
        {"tag_key": key, "tag_values": list(allowed)} for key, allowed in values.items()
    ]


def columns(*names: str) -> list[dict]:
    return [{"name": name, "type": "string"} for name in names]


def properties(*pairs: tuple[str, str]) -> list[dict]:
    return [{"key": key, "value": value} for key, value in pairs]


def write_file(path: Path, *lines: str, arrived: int | None = None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    if arrived is not None:
        os.utime(path, (arrived, arrived))


def get_file_mtimes(directory) -> dict[str, int]:
    """Map each non-hidden file under a directory to its modification time in nanoseconds."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        str(path): path.stat().st_mtime_ns for path in files if path.name[0] not in "._"
    }


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_row_counts(df) -> list[int]:
    """Return the rows written by each shuffle of an already collected DataFrame."""
    return _get_shuffle_metric(df, "shuffleRecordsWritten")


def get_shuffle_bytes(df) -> list[int]:
    """Return the uncompressed size in bytes of each shuffle of an already collected DataFrame."""
    return _get_shuffle_metric(df, "dataSize")


def _get_shuffle_metric(df, metric_name: str) -> list[int]:
    metric_values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric_name).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return metric_values


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
