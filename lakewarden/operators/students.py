"""Maintain one curated record per student and resolve identities across student IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, count, expr, isnull, lit, xxhash64

from lakewarden.frames import materialize, prepare_for_skew_join
from lakewarden.operators.graphs import connected_components
from lakewarden.registrations import (
    CAMPUS,
    IS_KNOWN_STUDENT,
    LEVEL,
    STUDENT_ID,
    TERM_LABEL,
    YEAR,
)

STANDING_COLUMNS = [CAMPUS, LEVEL, "major_code", "units_completed_ttd"]

# Ascending sort key that ranks the row to keep for each student first: latest term, most units,
# then lowest campus, level and major, with nulls last.
_LATEST_RECORD_ORDER = f"""-int(replace(last_term, '-', '')),
    units_completed_ttd IS NULL, -units_completed_ttd, {CAMPUS},
    {LEVEL} IS NULL, {LEVEL}, major_code IS NULL, major_code"""
# Only SSNs with exactly nine digits, not all zeros, are used to link students.
_VALID_SSN = r"""IF(
    social_security_number RLIKE '\\A(?!0{9})[0-9]{9}\\z', social_security_number, NULL)"""


def upsert_student_records(
    records: DataFrame | None, registrations: DataFrame
) -> DataFrame:
    """Upsert end-of-term registrations into the curated records; pass None to start a new table.

    Each record stores its set of ``terms`` rather than a count, which makes the upsert
    idempotent.
    """
    candidates = registrations.filter(IS_KNOWN_STUDENT).selectExpr(
        STUDENT_ID,
        f"{TERM_LABEL} AS last_term",
        *STANDING_COLUMNS,
        f"array({TERM_LABEL}) AS terms",
    )
    if records is not None:
        candidates = candidates.unionByName(records)
    return (
        candidates.groupBy(STUDENT_ID)
        .agg(
            expr(
                f"min(struct({_LATEST_RECORD_ORDER}, last_term, units_completed_ttd)) AS best"
            ),
            expr("sort_array(array_distinct(flatten(collect_set(terms)))) AS terms"),
        )
        .select(
            STUDENT_ID,
            *(f"best.{name}" for name in ("last_term", *STANDING_COLUMNS)),
            "terms",
        )
    )


def compute_term_fingerprints(registrations: DataFrame) -> DataFrame:
    """Sum row hashes per ``term`` to detect changes that could affect the curated records."""
    row_hash = xxhash64(
        *(
            part
            for name in (STUDENT_ID, *STANDING_COLUMNS)
            for part in (name, isnull(name))
        )
    )
    return (
        registrations.filter(IS_KNOWN_STUDENT)
        .groupBy(YEAR, expr(TERM_LABEL).alias("term"))
        .agg(F.sum(row_hash.cast("decimal(28)")).alias("fingerprint"))
    )


def refresh_terms(
    records: DataFrame, registrations: DataFrame, changed_terms: set[str]
) -> DataFrame:
    """Incrementally update the records from registrations where only ``changed_terms`` changed.

    Rows for those terms are upserted. A correction can also remove data, so any record that
    already includes one of those terms is rebuilt from all of that student's registrations.
    """
    is_stale = arrays_overlap("terms", lit(sorted(changed_terms)))
    updates = registrations.filter(expr(TERM_LABEL).isin(*changed_terms))
    if not (stale_records := records.filter(is_stale)).isEmpty():
        updates = updates.unionByName(
            registrations.join(stale_records, STUDENT_ID, "left_semi")
        )
    return upsert_student_records(records.filter(~is_stale), updates)


def link_identities(registrations: DataFrame) -> DataFrame:
    """Return each student's ``person_id`` and the number of student IDs linked to that person.

    Students who share a social security number are treated as one person, transitively. Each is
    linked only to the lowest student ID with that number, rather than pairwise to all the others.
    """
    student_ssns = materialize(
        registrations.filter(IS_KNOWN_STUDENT)
        .selectExpr(f"{STUDENT_ID} AS node", f"{_VALID_SSN} AS number")
        .distinct(),
        "student-numbers",
    )
    shared_ssns = (
        student_ssns.filter("number IS NOT NULL")
        .groupBy("number")
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        student_ssns.join(prepare_for_skew_join(shared_ssns), "number")
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("members"))
    return (
        student_ssns.select("node")
        .distinct()
        .join(
            components.join(prepare_for_skew_join(component_sizes), "component"),
            "node",
            "left",
        )
        .selectExpr(
            f"node AS {STUDENT_ID}",
            "coalesce(component, node) AS person_id",
            "coalesce(members, 1) AS linked_students",
        )
    )
