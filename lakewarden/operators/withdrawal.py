"""Predict withdrawal risk for third-week registrations with logistic regression.

Features are limited to academic standing: units, grade points, level, class year, registration
status and part-time status. The model uses no identifying or demographic attributes.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakewarden.frames import materialize
from lakewarden.registrations import (
    IS_KNOWN_STUDENT,
    LEVEL,
    STUDENT_ID,
    TERM,
    THIRD_WEEK_LOAD,
    WITHDREW,
    YEAR,
)
from lakewarden.storage import new_scratch_path

CASE_KEY = [STUDENT_ID, YEAR, TERM]

_GRADED_UNITS = "units_attempted_ttd_graded_uc"

CATEGORICAL_FEATURES = [
    LEVEL,
    "class_year_code",
    "registration_status_code",
    "part_time_code",
]
# Feature name -> (SQL expression, upper bound at which values are clipped).
NUMERIC_FEATURES = {
    "grade_average": (f"try_divide(double(grade_points_ttd_uc), {_GRADED_UNITS})", 4),
    "pass_rate": (
        f"try_divide(double(units_passed_ttd_graded_uc), {_GRADED_UNITS})",
        1,
    ),
    "has_incomplete": ("sign(units_incomplete_ttd_uc)", 1),
    "course_load": (THIRD_WEEK_LOAD, 40),
    "progress": ("units_completed_ttd", 400),
}
BINS_PER_FEATURE = 20
NUM_HASH_FEATURES = 1024
REGULARIZATION = 0.001
TOLERANCE = 1e-4


def build_withdrawal_cases(
    third_week_df: DataFrame, end_of_term_df: DataFrame
) -> DataFrame:
    """Join third-week features to the ``withdrew`` label, one row per student and term in both tables."""
    features_df = (
        third_week_df.filter(IS_KNOWN_STUDENT)
        .groupBy(*CASE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in CATEGORICAL_FEATURES),
            *(
                F.expr(f"max(double({expr})) AS {name}")
                for name, (expr, _) in NUMERIC_FEATURES.items()
            ),
        )
    )
    grouped_outcomes = end_of_term_df.filter(IS_KNOWN_STUDENT).groupBy(*CASE_KEY)
    return features_df.join(
        grouped_outcomes.agg(F.expr(f"bool_or({WITHDREW}) AS withdrew")), CASE_KEY
    )


def score_withdrawal_risk(training_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Fit a model on ``training_df`` only, and add the predicted ``risk`` to ``cases_df``.

    Rows with identical features and label are aggregated into one weighted row, so the training
    data is scanned once and the solver iterates over a table of bounded size. If the training data
    is empty or has a single class, every case gets the Laplace-smoothed withdrawal rate.
    """
    numeric_cols = [
        f"{name}_{suffix}"
        for name in NUMERIC_FEATURES
        for suffix in ("step", "missing")
    ]
    label = col("withdrew").cast("double").alias("label")
    weighted_df = materialize(
        _add_features(training_df)
        .groupBy(*CATEGORICAL_FEATURES, *numeric_cols, label)
        .count(),
        "past",
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        smoothed_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
        return cases_df.withColumn("risk", lit(smoothed_rate))
    stages = [
        FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=CATEGORICAL_FEATURES,
            outputCol="codes",
        ),
        VectorAssembler(inputCols=[*numeric_cols, "codes"], outputCol="features"),
        LogisticRegression(weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE),
    ]
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized to tasks once it has observed any metrics.
    model_path = new_scratch_path(cases_df.sparkSession, "withdrawal-model")
    Pipeline(stages=stages).fit(weighted_df).save(model_path)
    scored_df = PipelineModel.load(model_path).transform(_add_features(cases_df))
    return scored_df.select(
        *cases_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _add_features(cases_df: DataFrame) -> DataFrame:
    """Clip and bin each numeric feature, and flag missing values (e.g. in a student's first term)."""
    bin_exprs = (
        f"rint(least(greatest({name}, 0), {upper_bound}) * {BINS_PER_FEATURE} / {upper_bound}) AS {name}_step"
        for name, (_, upper_bound) in NUMERIC_FEATURES.items()
    )
    missing_exprs = (
        f"double({name} IS NULL) AS {name}_missing" for name in NUMERIC_FEATURES
    )
    return cases_df.selectExpr("*", *bin_exprs, *missing_exprs)
