"""Jobs that produce student-level records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakewarden.frames import iter_control_rows, materialize, union_all
from lakewarden.lake import Lake
from lakewarden.operators.students import (
    STANDING_COLUMNS,
    link_identities,
    refresh_terms,
    compute_term_fingerprints,
    upsert_student_records,
)
from lakewarden.operators.withdrawal import (
    CASE_KEY,
    score_withdrawal_risk,
    build_withdrawal_cases,
)
from lakewarden.registrations import FEEDS, STUDENT_ID, YEAR

RECORDS_TABLE = "student_records"
MERGED_TERMS_TABLE = "student_record_terms"


def curate_student_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update ``student_records`` with each student's first and last term and latest standing.

    The first run backfills the table from all years before the latest. Every run then
    incrementally merges the terms whose fingerprints changed since the last merge: new terms, and
    late-arriving or corrected terms from any year.
    """
    lake = Lake(spark, data_dir, work_dir)
    registrations = lake.table("reg_eot")
    fingerprints = materialize(
        compute_term_fingerprints(registrations), "term-fingerprints"
    )
    if lake.published(MERGED_TERMS_TABLE) is None:
        is_prior_year = col(YEAR) < fingerprints.agg(F.max(YEAR)).first()[0]
        lake.publish(
            RECORDS_TABLE,
            upsert_student_records(None, registrations.filter(is_prior_year)),
        )
        lake.publish(MERGED_TERMS_TABLE, fingerprints.filter(is_prior_year))
    merged_terms = lake.published(MERGED_TERMS_TABLE)
    records = lake.published(RECORDS_TABLE)
    fingerprint_diff = fingerprints.subtract(merged_terms).unionByName(
        merged_terms.subtract(fingerprints)
    )
    if changed_terms := {row["term"] for row in iter_control_rows(fingerprint_diff)}:
        records = lake.publish(
            RECORDS_TABLE, refresh_terms(records, registrations, changed_terms)
        )
        lake.publish(MERGED_TERMS_TABLE, fingerprints)
    return records.selectExpr(
        STUDENT_ID,
        "array_min(terms) AS first_term",
        "last_term",
        "bigint(size(terms)) AS terms_enrolled",
        *STANDING_COLUMNS,
    )


def link_student_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link student IDs that belong to the same person across transfers and corrections."""
    lake = Lake(spark, data_dir)
    tables = (lake.table(feed.typed.name) for feed in FEEDS)
    return link_identities(
        union_all(df.select(STUDENT_ID, "social_security_number") for df in tables)
    )


def predict_withdrawal(
    spark: SparkSession, data_dir: str, *, from_year: str = "2023"
) -> DataFrame:
    """Score withdrawal risk for registrations from ``from_year`` on, training on earlier years."""
    lake = Lake(spark, data_dir)
    cases = materialize(
        build_withdrawal_cases(lake.table("reg_3wk"), lake.table("reg_eot")), "cases"
    )
    is_training = col(YEAR) < from_year
    scored = score_withdrawal_risk(
        cases.filter(is_training), cases.filter(~is_training)
    )
    return scored.select(*CASE_KEY, "withdrew", "risk")
