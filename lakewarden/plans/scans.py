"""Scans of the raw and typed tables, the archive, and the auxiliary campus feeds.

Auxiliary feeds land alongside the regular deliveries. Each has its own text format, identified
by its file extension.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakewarden.functions.sql import literal, literal_list
from lakewarden.operators.loading import Zones
from lakewarden.registrations import (
    CAMPUS,
    END_OF_TERM,
    PARTITION_COLUMNS,
    RECORD_TYPE,
    STUDENT_ID,
    TERM,
    THIRD_WEEK,
    THIRD_WEEK_CSV,
    UNITS,
    YEAR,
)
from lakewarden.sources.landing import scan_landed_files
from lakewarden.sources.projection import scan_projected
from lakewarden.sources.tables import read_table
from lakewarden.spec import HEADER_PROPERTY, Column, Feed, TableSpec
from lakewarden.storage import join_path

AUXILIARY_FEEDS = {
    ".csv": THIRD_WEEK_CSV.raw,
    ".esc": replace(
        THIRD_WEEK.raw,
        serde_properties={
            "field.delim": "|",
            "escape.delim": "\\",
            "serialization.null.format": "NULL",
            "line.delim": "\n",
        },
    ),
    ".hdr": replace(END_OF_TERM.raw, properties={HEADER_PROPERTY: "3"}),
    ".lst": TableSpec(
        "course_loads",
        (
            Column(STUDENT_ID),
            Column("majors", "array<string>"),
            Column("units", "map<string,string>"),
        ),
        serde_properties={
            "field.delim": "|",
            "collection.delim": ",",
            "mapkey.delim": ":",
        },
    ),
}
# Fields from the start, middle and very end of a line, used to verify that it was split correctly.
KEY_FIELDS = (STUDENT_ID, "name", UNITS, "sexual_orientation_please_specify")


def scan_delimited(
    spark: SparkSession,
    zones: Zones,
    feed: Feed = THIRD_WEEK,
    columns: Sequence[str] = ("record_type_code", *KEY_FIELDS),
) -> DataFrame:
    """Read fields from a raw table exactly as they were delivered."""
    return read_table(spark, zones.raw(feed)).select(*zones.keys, *columns)


def scan_csv(
    spark: SparkSession, landing: str, columns: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Read third-week registrations from quoted CSV files with a header."""
    return _scan_auxiliary_feed(spark, landing, ".csv").select("file_name", *columns)


def scan_delimited_escaped(
    spark: SparkSession, landing: str, columns: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Read third-week registrations from files with backslash escapes and a ``NULL`` marker."""
    return _scan_auxiliary_feed(spark, landing, ".esc").select("file_name", *columns)


def scan_skip_header(
    spark: SparkSession, landing: str, columns: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Read end-of-term registrations, skipping each file's multi-line header."""
    return _scan_auxiliary_feed(spark, landing, ".hdr").select("file_name", *columns)


def scan_delimited_nested(spark: SparkSession, landing: str) -> DataFrame:
    """Read each student's majors and units by division from the course load files."""
    return _scan_auxiliary_feed(spark, landing, ".lst").selectExpr(
        "file_name",
        STUDENT_ID,
        "array_size(majors) AS major_count",
        "try_element_at(majors, 1) AS first_major",
        "try_element_at(majors, -1) AS last_major",
        "array_size(map_keys(units)) AS unit_count",
        *(
            f"units['{level}'] AS {level}_units"
            for level in ("lower", "upper", "graduate")
        ),
    )


def scan_parquet(
    spark: SparkSession,
    zones: Zones,
    term: str = "3",
    campuses: Sequence[str] = ("01", "02"),
    min_units: int = 90,
) -> DataFrame:
    """Read end-of-term rows with at least ``min_units`` units, pruning partitions and columns."""
    partition_filter = (
        f"{TERM} = {literal(term)} AND {CAMPUS} IN ({literal_list(campuses)})"
    )
    return (
        read_table(spark, zones.typed(END_OF_TERM), partition_filter)
        .filter(col(UNITS) >= min_units)
        .select(
            STUDENT_ID,
            "major_code",
            UNITS,
            "grade_points_curr_term",
            *PARTITION_COLUMNS,
        )
    )


def archive_spec(location: str) -> TableSpec:
    """Build the end-of-term archive's table spec, with campus-first paths like ``01/2023/t3``."""
    template = join_path(location, f"${{{CAMPUS}}}", f"${{{YEAR}}}", f"t${{{TERM}}}")
    return replace(
        END_OF_TERM.typed.at(location),
        columns=(*END_OF_TERM.typed.columns, Column(RECORD_TYPE)),
        partition_keys=(Column(CAMPUS), Column(YEAR), Column(TERM)),
        properties={
            "projection.enabled": "true",
            f"projection.{CAMPUS}.type": "integer",
            f"projection.{CAMPUS}.range": "1,9",
            f"projection.{CAMPUS}.digits": "2",
            f"projection.{YEAR}.type": "integer",
            f"projection.{YEAR}.range": "2021,2026",
            f"projection.{TERM}.type": "enum",
            f"projection.{TERM}.values": "1,2,3",
            "storage.location.template": template,
        },
    )


def scan_projected_partitions(
    spark: SparkSession, archive: str, term: str = "3"
) -> DataFrame:
    """Count rows and sum units for one archived term, by year and campus.

    Partition projection avoids listing the partitions of other terms.
    """
    return (
        scan_projected(spark, archive_spec(archive), f"{TERM} = {literal(term)}")
        .groupBy(YEAR, TERM, CAMPUS)
        .agg(count("*").alias("row_count"), F.sum(UNITS).cast("double").alias("units"))
    )


def _scan_auxiliary_feed(
    spark: SparkSession, landing: str, extension: str
) -> DataFrame:
    return scan_landed_files(spark, landing, extension, AUXILIARY_FEEDS[extension])
