"""Reporting tables over the typed registrations.

The data is heavily skewed by campus and major, so each report first aggregates per student or
into a sketch, which distributes evenly. Window functions run only on aggregated results.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    rank,
    xxhash64,
)

from lakewarden.frames import union_all
from lakewarden.functions.sql import literal_list
from lakewarden.lake import Lake
from lakewarden.registrations import (
    CAMPUS,
    END_OF_TERM_LOAD,
    ETHNICITY_FLAGS,
    FEEDS,
    IS_KNOWN_STUDENT,
    LEVEL,
    STUDENT_ID,
    TERM,
    TERM_LABEL,
    THIRD_WEEK_LOAD,
    WITHDREW,
    YEAR,
)

# 2^15 buckets give an HLL sketch a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# With more flags per bitmask, the generated packing code is too large for the JVM to compile.
FLAGS_PER_WORD = 16


def headcount_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish exact headcount and attempted units, rolled up by year, term, campus and level.

    Pre-aggregated rows are repartitioned by student so that all five rollup levels are
    deduplicated within a partition, instead of shuffling every row five times.
    """
    lake = Lake(spark, data_dir, work_dir)
    keys = [YEAR, TERM, CAMPUS, LEVEL]
    per_student = (
        lake.table("reg_3wk")
        .groupBy(*keys, expr(f"IF({IS_KNOWN_STUDENT}, {STUDENT_ID}, NULL) AS student"))
        .agg(count("*").alias("registrations"), F.sum(THIRD_WEEK_LOAD).alias("units"))
        .repartition("student")
    )
    rollup_keys = (
        f"IF(depth > {i}, {key}, NULL) AS {key}" for i, key in enumerate(keys)
    )
    sums = [F.sum(name).alias(name) for name in ("registrations", "units")]
    summary = (
        per_student.selectExpr("*", f"explode(sequence(0, {len(keys)})) AS depth")
        .selectExpr("student", "depth", *rollup_keys, "registrations", "units")
        .groupBy("student", "depth", *keys)
        .agg(*sums)
        .groupBy("depth", *keys)
        .agg(count("student").alias("students"), *sums)
        .selectExpr(
            "depth", *keys, "registrations", "students", "double(units) AS units"
        )
    )
    return lake.publish("headcount_rollup", summary)


def approx_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count for every combination of year, campus and level.

    HLL sketches are built once at the finest grain and then merged for the subtotals.
    """
    lake = Lake(spark, data_dir)
    key_codes = {YEAR: "y", CAMPUS: "c", LEVEL: "l"}
    registrations = union_all(
        lake.table(feed.typed.name).select(*key_codes, STUDENT_ID) for feed in FEEDS
    )
    grouping_sql = ", ".join(
        f"IF(grouping({key}) = 0, '{code}', '')" for key, code in key_codes.items()
    )
    sketch = hll_sketch_agg(xxhash64(STUDENT_ID), SKETCH_BITS)
    return (
        registrations.filter(IS_KNOWN_STUDENT)
        .groupBy(*key_codes)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .cube(*key_codes)
        .agg(
            expr(f"concat({grouping_sql})").alias("grouped_by"),
            F.sum("rows").alias("registrations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
        .select("grouped_by", *key_codes, "registrations", "students")
    )


def approx_unit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of completed units by year, campus and level."""
    keys = [YEAR, CAMPUS, LEVEL]
    units_col = "units_completed_ttd"
    estimates = percentile_approx(
        units_col, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_exprs = (
        f"estimates[{i}] AS {name}" for i, name in enumerate(PERCENTILES)
    )
    return (
        Lake(spark, data_dir)
        .table("reg_eot")
        .filter(f"{units_col} IS NOT NULL")
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .selectExpr(*keys, "value_count", *percentile_exprs)
    )


def ethnicity_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total headcount, single-group headcount and share by ethnic group, year and campus.

    The 80 flags are packed into a few bitmasks before the shuffle and unpacked only after students
    with identical flags have been aggregated.
    """
    bitmasks = {
        f"{scheme}_{index}": (scheme, dict(flags))
        for scheme, all_flags in ETHNICITY_FLAGS.items()
        for index, flags in enumerate(batched(all_flags.items(), FLAGS_PER_WORD))
    }

    def pack_flags(flags: dict[str, str]) -> str:
        bits = (
            f"IF({flag} = 'Y', {1 << bit}L, 0L)"
            for bit, flag in enumerate(flags.values())
        )
        return " + ".join(bits)

    def unpack_flags(mask: str, scheme: str, flags: dict[str, str]) -> str:
        bit_count_sql = " + ".join(
            f"bit_count({m})"
            for m, (mask_scheme, _) in bitmasks.items()
            if mask_scheme == scheme
        )
        names_sql = f"filter(array({literal_list(flags)}), (name, bit) -> bit_get({mask}, bit) = 1)"
        return f"""transform({names_sql}, name ->
            struct('{scheme}' AS scheme, name AS ethnic_group, {bit_count_sql} = 1 AS alone))"""

    keys = [YEAR, CAMPUS]
    bitmask_counts = (
        _load_known_students(Lake(spark, data_dir), "reg_3wk")
        .groupBy(*keys, STUDENT_ID)
        .agg(
            *(
                expr(f"bit_or({pack_flags(flags)}) AS {mask}")
                for mask, (_, flags) in bitmasks.items()
            )
        )
        .groupBy(*keys, *bitmasks)
        .agg(count("*").alias("students"))
    )
    # The null entry adds a group containing every student, which provides the share's denominator.
    groups_sql = ", ".join(
        unpack_flags(mask, *layout) for mask, layout in bitmasks.items()
    )
    total_students = F.max("students").over(Window.partitionBy(*keys))
    return (
        bitmask_counts.selectExpr(
            *keys, "students", f"inline(concat({groups_sql}, array(NULL)))"
        )
        .groupBy(*keys, "scheme", "ethnic_group")
        .agg(
            F.sum("students").alias("students"),
            expr("sum(IF(alone, students, 0))").alias("students_alone"),
        )
        .withColumn("share", col("students") / total_students)
        .filter("scheme IS NOT NULL")
    )


def grade_average_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit-weighted grade average and size rank of each major by year and campus."""
    units_col = "units_attempted_graded_current_term"
    points_col = "grade_points_curr_term"
    rank_window = Window.partitionBy(YEAR, CAMPUS).orderBy(desc("registrations"))
    return (
        Lake(spark, data_dir)
        .table("reg_eot")
        .filter(f"{units_col} > 0 AND {points_col} IS NOT NULL")
        .groupBy(YEAR, CAMPUS, "major_code")
        .agg(
            count("*").alias("registrations"),
            expr(f"double(sum({units_col}))").alias("graded_units"),
            expr(f"double(sum({points_col})) / double(sum({units_col}))").alias(
                "grade_average"
            ),
        )
        .withColumn("size_rank", rank().over(rank_window))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-term retention for each cohort, defined by entry term and campus."""
    cohort_keys = ["cohort_term", "cohort_campus"]
    enrollment_history = (
        _load_known_students(Lake(spark, data_dir), "reg_3wk")
        .groupBy(STUDENT_ID)
        .agg(
            expr(
                f"min(struct({TERM_LABEL} AS cohort_term, {CAMPUS} AS cohort_campus)) AS entry"
            ),
            expr(f"collect_set({TERM_LABEL}) AS terms"),
        )
    )
    # Every student is registered in their entry term, so the maximum count is the cohort size.
    return (
        enrollment_history.selectExpr("entry.*", "explode(terms) AS term")
        .groupBy(*cohort_keys, "term")
        .agg(count("*").alias("retained"))
        .withColumn(
            "cohort_size", F.max("retained").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", expr("retained / cohort_size"))
    )


def reconcile_term_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile third-week and end-of-term enrollment for each term and campus.

    Counts the students who completed, withdrew or appear in only one feed, and sums the change in
    units for those who completed.
    """
    lake = Lake(spark, data_dir)
    keys = [YEAR, TERM, CAMPUS]
    third_week_df = _load_known_students(lake, "reg_3wk").selectExpr(
        *keys, STUDENT_ID, "true AS started", f"{THIRD_WEEK_LOAD} AS first_load"
    )
    end_of_term_df = _load_known_students(lake, "reg_eot").selectExpr(
        *keys, STUDENT_ID, f"{WITHDREW} AS withdrew", f"{END_OF_TERM_LOAD} AS last_load"
    )
    value_cols = ("started", "first_load", "withdrew", "last_load")
    return (
        union_all([third_week_df, end_of_term_df])
        .groupBy(*keys, STUDENT_ID)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .withColumn("stayed", expr("started AND NOT withdrew"))
        .groupBy(*keys)
        .agg(
            expr("count_if(stayed) AS completed"),
            expr("count_if(started AND withdrew) AS withdrew"),
            expr("count_if(withdrew IS NULL) AS third_week_only"),
            expr("count_if(started IS NULL) AS end_of_term_only"),
            expr(
                "double(sum(last_load - first_load) FILTER (WHERE stayed)) AS units_change"
            ),
        )
    )


def _load_known_students(lake: Lake, table: str) -> DataFrame:
    return lake.table(table).filter(IS_KNOWN_STUDENT)
