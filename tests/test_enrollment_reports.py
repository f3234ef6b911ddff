"""Tests for the enrollment and delivery reports on a small dataset with hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from lakewarden.plans import quality, reports
from tests.helpers import bag, make_registration, create_test_lake

ASIAN = "ethnic_ipeds_new_asian_reg"
WHITE = "ethnic_ipeds_new_white_reg"


def make_third_week_registration(student_id, term, campus, units=None, **values):
    attempted_units = None if units is None else Decimal(units)
    values["units_attempted_graded_pnp_current_term"] = attempted_units
    return make_registration(
        student_id, term=term, campus=campus, record_type="3WK", **values
    )


def make_end_of_term_registration(
    student_id, major, graded_units, grade_points, **values
):
    values["units_attempted_graded_current_term"] = Decimal(graded_units)
    values["grade_points_curr_term"] = (
        None if grade_points is None else Decimal(grade_points)
    )
    return make_registration(
        student_id, major_code=major, units_attempted_curr_pnp=Decimal(1), **values
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    lake = create_test_lake(
        spark,
        tmp_path_factory.mktemp("reports"),
        reg_3wk=[
            make_third_week_registration(
                "a", "1", "01", 10, student_level_code="U", **{ASIAN: "Y"}
            ),
            make_third_week_registration(
                "a", "1", "01", 12, student_level_code="U", **{WHITE: "Y"}
            ),
            make_third_week_registration(
                "b", "1", "01", **{ASIAN: "Y", WHITE: "y", "ethnic_uc_thai_reg": "Y"}
            ),
            make_third_week_registration("c", "1", "01"),
            make_third_week_registration("0000000000", "1", "01", **{WHITE: "Y"}),
            make_third_week_registration("a", "3", "02", 4, student_level_code="U"),
        ],
        reg_eot=[
            make_end_of_term_registration("a", "001", 8, 24),
            make_end_of_term_registration("a", "001", 2, 8),
            make_end_of_term_registration(
                "b", None, 4, 4, reg_status_prior_to_withdrawal="C"
            ),
            make_end_of_term_registration("d", "002", 4, 12),
            make_end_of_term_registration(None, "002", 0, 9),
            make_end_of_term_registration(None, "002", 4, None),
        ],
        landing_files=[
            (1, "reg_3wk_2023_3_01_v2.txt", 1_000_000),
            (2, "reg_3wk_2023_3_01_v1.txt", 2_000_000),
            (3, "reg_eot_2023_1_01_v1.txt", 3_000_000),
        ],
        landing_lines=[
            (1, 1, "old"),
            (2, 1, "3| 01 |\\N"),
            (2, 2, "3|01| "),
            (2, 3, "|été"),
        ],
    )
    return lake.data_dir


def test_rollup_counts_distinct_students_and_separates_null_level_from_subtotal(
    spark, source
):
    assert bag(reports.headcount_rollup(spark, source)) == bag(
        [
            (4, "2023", "1", "01", "U", 2, 1, 22),
            (4, "2023", "1", "01", None, 3, 2, None),
            (4, "2023", "3", "02", "U", 1, 1, 4),
            (3, "2023", "1", "01", None, 5, 3, 22),
            (3, "2023", "3", "02", None, 1, 1, 4),
            (2, "2023", "1", None, None, 5, 3, 22),
            (2, "2023", "3", None, None, 1, 1, 4),
            (1, "2023", None, None, None, 6, 3, 26),
            (0, None, None, None, None, 6, 3, 26),
        ]
    )


def test_ethnicity_flags_are_aggregated_per_student(spark, source):
    assert bag(
        reports.ethnicity_headcount(spark, source).drop("year_registered")
    ) == bag(
        [
            ("01", "broad", "asian", 2, 1, 2 / 3),
            ("01", "broad", "white", 1, 0, 1 / 3),
            ("01", "detail", "thai", 1, 1, 1 / 3),
        ]
    )


def test_grade_averages_are_weighted_and_tied_majors_share_rank(spark, source):
    rows = reports.grade_average_by_major(spark, source).collect()
    expected = [("001", 2, 10, 3.2, 1), (None, 1, 4, 1, 2), ("002", 1, 4, 3, 2)]
    assert bag(row[2:] for row in rows) == bag(expected)


def test_retention_includes_students_returning_at_another_campus(spark, source):
    expected = [
        ("2023-1", "01", "2023-1", 3, 3, 1),
        ("2023-1", "01", "2023-3", 1, 3, 1 / 3),
    ]
    assert bag(reports.cohort_retention(spark, source)) == bag(expected)


def test_reconciliation_compares_max_units_of_students_who_completed_term(
    spark, source
):
    expected = [
        ("2023", "1", "01", 1, 1, 1, 1, -3),
        ("2023", "3", "02", 0, 0, 1, 0, None),
    ]
    assert bag(reports.reconcile_term_enrollment(spark, source)) == bag(expected)


def test_field_profile_counts_null_blank_and_populated_values(spark, source):
    rows = sorted(map(tuple, quality.profile_raw_fields(spark, source).collect()))
    assert len(rows) == 135
    assert rows[:4] == [
        ("3WK", 1, "record_type_code", 0, 1, 2, 1, 1),
        ("3WK", 2, "campus_code", 0, 0, 3, 2, 3),
        ("3WK", 3, "identification_number", 2, 1, 0, 0, None),
        ("3WK", 4, "file_year", 3, 0, 0, 0, None),
    ]


def test_delivery_status_is_reported_for_every_term_campus_and_file_type(spark, source):
    assert bag(
        quality.missing_deliveries(spark, source).drop("year_registered")
    ) == bag(
        [
            ("1", "3WK", "01", "loaded", 0, 5, None),
            ("1", "EOT", "01", "empty", 1, 0, datetime(1970, 1, 1, second=3)),
            ("3", "3WK", "01", "delivered", 2, 3, datetime(1970, 1, 1, second=2)),
            ("3", "3WK", "02", "loaded", 0, 1, None),
            ("1", "3WK", "02", "missing", 0, 0, None),
            ("1", "EOT", "02", "missing", 0, 0, None),
            ("3", "EOT", "01", "missing", 0, 0, None),
            ("3", "EOT", "02", "missing", 0, 0, None),
        ]
    )
