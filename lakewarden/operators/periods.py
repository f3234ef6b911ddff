"""Compute grant validity periods, equivalent to those derived from nightly snapshots.

Snapshots are never materialized. A grant's history has one row for each ``night`` on which a sheet
affected it, with null for the initial state. Its state on any night is derived from the running
maxima of those rows. A grant therefore has at most one row per day, regardless of how many
requests reference it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, struct

from lakewarden.operators.grants import (
    GRANT_KEY,
    changes_to_history,
    merge_history,
    requests_to_changes,
    init_history,
    add_grant_state,
)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"


def init_daily_history(grants: DataFrame) -> DataFrame:
    """Initialize the daily history from the grants held before any sheet is applied."""
    return (
        init_history(grants).drop("detail").withColumn("night", lit(None).cast("date"))
    )


def extend_daily_history(
    daily_history: DataFrame, requests: DataFrame, end_date: str
) -> DataFrame:
    """Merge valid requests submitted on or before ``end_date`` into the history, idempotently."""
    dated_requests = requests.withColumn("night", expr(_UTC_DAY))
    changes = requests_to_changes(
        dated_requests.filter(col("night") <= lit(end_date).cast("date")), "night"
    )
    return merge_history(
        daily_history.unionByName(changes_to_history(changes, "night").drop("detail")),
        "night",
    )


def build_grant_periods(daily_history: DataFrame) -> DataFrame:
    """Return each maximal period in which a grant is held with the same ``grantable`` value.

    ``valid_from`` is null for a grant held since the initial state. ``valid_to`` is exclusive;
    both it and ``ended_by`` are null while the period is still open.
    """
    grant_window = Window.partitionBy(*GRANT_KEY).orderBy("night")
    running_maxima = {
        name: F.max(name).over(grant_window)
        for name in daily_history.drop(*GRANT_KEY, "night").columns
    }
    state = struct("held", "grantable")
    ended_by = """CASE WHEN NOT next.held THEN 'removed'
        WHEN next.grantable THEN 'upgraded' WHEN NOT next.grantable THEN 'downgraded' END"""
    return (
        add_grant_state(daily_history.withColumns(running_maxima))
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(grant_window)))
        .filter("changed")
        .withColumn(
            "next", lead(struct("night", "held", "grantable")).over(grant_window)
        )
        .filter("held")
        .selectExpr(
            *GRANT_KEY,
            "grantable",
            "night AS valid_from",
            "next.night AS valid_to",
            f"{ended_by} AS ended_by",
        )
    )
