from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakewarden.operators.students import link_identities, upsert_student_records
from lakewarden.plans import quality, reports, students
from lakewarden.streaming.quality import stream_delivery_quality
from tests.helpers import bag, make_registration, run_job, create_test_lake, table


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return data_dir.removesuffix("sf0.01") + "sf0.1"


def test_approx_headcounts_are_within_tolerance(spark, large_dir, duck):
    exact_counts = duck.sql(
        f"""SELECT if(grouping(y) = 0, 'y', '') || if(grouping(c) = 0, 'c', '')
                       || if(grouping(l) = 0, 'l', ''), y, c, l, count(*), count(DISTINCT student)
            FROM (SELECT year_registered y, campus_registered_code c, student_level_code l,
                         identification_number student
                  FROM read_parquet('{large_dir}/reg_???.parquet', union_by_name = true))
            WHERE student <> '0000000000' GROUP BY CUBE (y, c, l)"""
    ).fetchall()
    rows = reports.approx_headcount(spark, large_dir).collect()
    approx_counts = {row[:5]: row.students for row in rows}
    assert len(approx_counts) == len(exact_counts)
    for *group_key, count in exact_counts:
        assert approx_counts[tuple(group_key)] == pytest.approx(count, rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_tolerance(spark, large_dir, duck):
    groups = duck.sql(
        f"""SELECT year_registered, campus_registered_code, student_level_code, count(*),
                   list(units_completed_ttd ORDER BY units_completed_ttd)
            FROM '{large_dir}/reg_eot.parquet' WHERE units_completed_ttd IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    rows = reports.approx_unit_percentiles(spark, large_dir).collect()
    percentiles_by_group = {row[:4]: row[4:] for row in rows}
    assert len(percentiles_by_group) == len(groups)
    for *group_key, values in groups:
        for quantile, value in zip(
            reports.PERCENTILES.values(),
            percentiles_by_group[tuple(group_key)],
            strict=True,
        ):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_withdrawal_model_auc_and_calibration_on_holdout_year(spark, large_dir):
    predictions = students.predict_withdrawal(spark, large_dir).toPandas()
    num_positive = predictions.withdrew.sum()
    num_negative = (~predictions.withdrew).sum()
    rank_sum = predictions.risk.rank()[predictions.withdrew].sum()
    assert set(predictions.year_registered) == {"2023"}
    assert predictions.risk.between(0, 1).all()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.70
    assert predictions.risk.mean() == pytest.approx(
        predictions.withdrew.mean(), abs=0.03
    )


def test_predicts_withdrawal_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    third_week_rows = [
        make_registration(student, year)
        for student in "ab"
        for year in ("2022", "2023")
    ]
    end_of_term_rows = [
        make_registration(student, year, reg_status_prior_to_withdrawal=status)
        for student, status in (("a", None), ("b", "C"))
        for year in ("2022", "2023")
    ]
    lake = create_test_lake(
        spark, tmp_path, reg_3wk=third_week_rows, reg_eot=end_of_term_rows
    )
    predictions = students.predict_withdrawal(spark, lake.data_dir).collect()
    assert [row.risk for row in predictions] == pytest.approx([0.5, 0.5])


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def predict_risks(subdir, training_years, holdout_status):
        third_week_rows, end_of_term_rows = [], []
        for year in training_years:
            for i, (part_time, status) in enumerate([("N", None), ("Y", "C")] * 3):
                third_week_rows.append(
                    make_registration(str(i), year, part_time_code=part_time)
                )
                end_of_term_rows.append(
                    make_registration(
                        str(i), year, reg_status_prior_to_withdrawal=status
                    )
                )
        third_week_rows += [
            make_registration("full", part_time_code="N"),
            make_registration("blank"),
        ]
        third_week_rows += [make_registration("part", part_time_code="Y")] * 2
        end_of_term_rows += [
            make_registration(student, reg_status_prior_to_withdrawal=holdout_status)
            for student in ("full", "part", "blank", "late")
        ]
        lake = create_test_lake(
            spark, tmp_path / subdir, reg_3wk=third_week_rows, reg_eot=end_of_term_rows
        )
        predictions = students.predict_withdrawal(spark, lake.data_dir).collect()
        return {row.identification_number: row.risk for row in predictions}

    scores = predict_risks("stayed", ["2022"], None)
    assert scores["full"] < scores["blank"] < scores["part"]
    assert predict_risks("withdrew", ["2022"], "C") == pytest.approx(scores)
    assert predict_risks("no past", [], "C") == dict.fromkeys(scores, 0.5)


def test_out_of_order_upserts_match_full_rebuild(spark):
    rows = [
        make_registration("1", "2021", "3", units_completed_ttd=Decimal(90)),
        make_registration("1", campus="01"),
        make_registration("1", campus="02", units_completed_ttd=Decimal(5)),
        make_registration(
            "1", campus="02", units_completed_ttd=Decimal(5), student_level_code="U"
        ),
        make_registration(
            "1", campus="03", units_completed_ttd=Decimal(5), student_level_code="G"
        ),
        make_registration("0000000000"),
        make_registration(None),
    ]
    expected = bag([("1", "2023-1", "02", "U", None, 5, ["2021-3", "2023-1"])])
    assert bag(upsert_student_records(None, table(spark, "reg_eot", rows))) == expected
    records_df = None
    for batch in (rows[3:], rows[:3], rows[:3]):
        records_df = upsert_student_records(records_df, table(spark, "reg_eot", batch))
    assert bag(records_df) == expected


def test_curated_table_loads_new_years_idempotently(spark, tmp_path):
    lake = create_test_lake(spark, tmp_path, reg_eot=[make_registration("1", "2021")])
    run_job(students.curate_student_records, lake)
    new_years_df = table(
        spark,
        "reg_eot",
        [make_registration("1", "2022"), make_registration("1", "2023")],
    )
    new_years_df.write.parquet(lake.source_path("reg_eot"), "append")
    for _ in range(2):
        curated_row = run_job(students.curate_student_records, lake).first()
        assert curated_row[:4] == ("1", "2021-1", "2023-1", 3)


def test_curated_table_reflects_late_arriving_and_corrected_terms(spark, tmp_path):
    rows = [
        make_registration("1", "2021"),
        make_registration("1", "2023"),
        make_registration("gone", "2021"),
    ]
    lake = create_test_lake(spark, tmp_path, reg_eot=rows)
    run_job(students.curate_student_records, lake)
    lake.publish(
        "reg_eot", table(spark, "reg_eot", [rows[1], make_registration("late", "2022")])
    )
    assert bag(
        row[:4] for row in run_job(students.curate_student_records, lake).collect()
    ) == bag([("1", "2023-1", "2023-1", 1), ("late", "2022-1", "2022-1", 1)])


def test_links_identities_only_on_valid_ssns(spark):
    # These social security numbers are synthetic test data.
    student_ids_by_ssn = {
        "900000001": ["c", "b", "0000000000"],
        "900000002": ["c", "a"],
        "900000003": ["0000000000", "d"],
        **dict.fromkeys(
            ["000000000", "90000000", "900000004\n", "٩" * 9, None], ("a", "e")
        ),
    }
    rows = [
        make_registration(student_id, social_security_number=ssn)
        for ssn, student_ids in student_ids_by_ssn.items()
        for student_id in student_ids
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert bag(link_identities(table(spark, "reg_eot", rows))) == bag(expected)


def test_same_value_in_different_columns_is_a_conflict(spark, tmp_path):
    conflicting_rows = [
        make_registration("1", major_code_1="001"),
        make_registration("1", major_code_2="001"),
    ]
    lake = create_test_lake(
        spark,
        tmp_path,
        reg_3wk=[],
        reg_eot=conflicting_rows + [make_registration("2")] * 2,
    )
    audit_row = quality.audit_loaded_partitions(spark, lake.data_dir).first()
    assert (audit_row.repeated_students, audit_row.conflicting_students) == (2, 1)


def test_corrections_diff_compares_typed_values(spark, tmp_path):
    previous_lines = [
        "3|01|same|24",
        "3|01|changed|24",
        "3|01|removed",
        "3|01|0000000000",
        "3|01|\\N",
    ]
    current_lines = [
        "X| 01 |same |+24||",
        "3|01|changed|24",
        "3|02|changed|2024",
        "3|01|added",
        "",
    ]
    lake = create_test_lake(
        spark,
        tmp_path,
        landing_files=[
            (version, f"reg_3wk_2024_1_01_v{version}.txt", version)
            for version in (0, 1)
        ],
        landing_lines=[
            (version, *line)
            for version in (0, 1)
            for line in enumerate([previous_lines, current_lines][version])
        ],
    )
    diff_rows = quality.delivery_corrections_diff(spark, lake.data_dir).collect()
    assert bag(row[4:] for row in diff_rows) == bag(
        [
            ("added", "added", None),
            ("removed", "removed", None),
            ("changed", "changed", "file_campus_registered_code,file_year_registered"),
        ]
    )


def test_quality_stream_resumes_without_double_counting(spark, tmp_path):
    last_second_of_day_micros = (86_400 - 1) * 10**6
    lake = create_test_lake(
        spark,
        tmp_path,
        landing_files=[
            (1, "reg_eot_2024_1_07_v1.txt", last_second_of_day_micros),
            (2, "notes.txt", 0),
        ],
        landing_lines=[(1, 1, ""), (1, 2, "|" * 135), (2, 1, "")],
    )
    run_job(stream_delivery_quality, lake)
    new_lines_df = table(spark, "landing_lines", [(1, 3, "E|bad" + "|" * 135)])
    new_lines_df.write.parquet(lake.source_path("landing_lines"), "append")
    for _ in range(2):
        day, *counts = run_job(stream_delivery_quality, lake).first()
        assert (str(day), *counts) == ("1970-01-01", "EOT", "07", 3, 1, 1, 1)
