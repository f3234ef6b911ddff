"""Mix sources to target weights, with the weighted sampling of Efraimidis and Spirakis (2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder,
its documents are sorted by an exponential key divided by their quality, which gives a random order
biased towards high quality, and selected until their cumulative size reaches that remainder.

The sort has two levels, so no source has to fit in a single task. Keys are bucketed into slices by
their logarithm; per-slice sums identify the slice where the budget runs out, and only that slice is
sorted. Targets are computed on one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
)

from lakewarden.frames import broadcast_if_small, materialize
from lakewarden.llm.tasks import quoted_col, temp_column_name, uniform

LEAST_QUALITY, GREATEST_QUALITY = 1e-12, 1e12

# For any quality distribution, a slice holds at most 1 / (e * SLICES_PER_LOG_UNIT) of a source's
# documents.
SLICES_PER_LOG_UNIT = 256


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def word_ratio(text: Column, num_words: Column) -> Column:
    """Return a label-free quality weight: the ratio of words to words plus punctuation marks."""
    num_symbols = regexp_count(coalesce(text, lit("")), lit(r"\p{Punct}"))
    return (num_words + 1) / (num_words + num_symbols + 1)


def cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_window = Window.partitionBy(lit(0)).orderBy(asc_nulls_last("source"))
    cycle_index = (row_number().over(source_window) - 1) % len(weight_cycle)
    sources = docs.select(quoted_col(source_col).alias("source")).distinct()
    return sources.withColumn(
        "weight", lit([float(weight) for weight in weight_cycle])[cycle_index]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_epochs: int = 4,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality_col: str = "quality",
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, and its ``source_size`` and source ``target``.

    A budget of ``scale`` times the total size is allocated to sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed. Rows are never split, so a source meets its target to within half a row. Results
    are deterministic regardless of input partitioning. ``docs`` is read twice, and its wide columns
    are not shuffled unless there are too many sources to broadcast.

    Null is treated as a separate source, and a source without a positive weight gets no copies. A
    null or negative size counts as 0. Rows with a null, NaN or non-positive quality are sampled
    last. Rows with the same id, size and quality tie: each counts towards the target, and they are
    selected or skipped together. Empty input returns no rows, and input columns with the same names
    as the output columns are overwritten.
    """
    source = quoted_col(source_col)
    size = greatest(quoted_col(size_col).cast("long"), lit(0))
    quality = nanvl(quoted_col(quality_col).cast("double"), lit(0))
    quality = least(greatest(quality, lit(LEAST_QUALITY)), lit(GREATEST_QUALITY))
    exponential = -ln(uniform(lit(seed), quoted_col(id_col), size))
    sampling_key = ln(exponential / quality)
    keyed_df = docs.select(
        source.alias("source"), size.alias("size"), sampling_key.alias("key")
    )
    keyed_df = materialize(keyed_df, "mixture-keys").withColumn(
        "slice", floor(col("key") * SLICES_PER_LOG_UNIT)
    )
    plans = materialize(
        _plan_source_sampling(keyed_df, weights, scale, max_epochs), "mixture"
    )

    plan = col(plan_col := temp_column_name())
    plan_lookup = broadcast_if_small(plans.select(struct("*").alias(plan_col)))
    output_cols = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + when(sampling_key < plan["cutoff"], 1).otherwise(0),
    }
    return (
        docs.join(plan_lookup, source.eqNullSafe(plan["source"]))
        .withColumns(output_cols)
        .drop(plan_col)
    )


def repeat_rows(docs: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row ``copies_col`` times, dropping rows with zero copies."""
    temp_col = temp_column_name()
    repeats = array_repeat(lit(0), quoted_col(copies_col).cast("int"))
    return docs.withColumn(temp_col, explode(repeats)).drop(temp_col)


def _plan_source_sampling(
    keyed_df: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's full ``epochs`` and the ``cutoff`` below which keys get an extra copy."""
    slices = keyed_df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    source_sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    targets = _with_target_sizes(
        _null_safe_join(source_sizes, source_weights, "left"), scale, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    targets = materialize(
        targets.withColumns({"epochs": epochs, "rest": remainder}), "targets"
    )

    boundary_slices = (
        _null_safe_join(_with_preceding_size(slices, "slice"), targets)
        .filter("rest > 0 AND before <= rest AND rest < before + size")
        .selectExpr("source", "slice", "rest - before AS rest")
    )
    boundary_rows = _null_safe_join(
        keyed_df, broadcast_if_small(materialize(boundary_slices, "last-slices"))
    )
    key_sizes = boundary_rows.groupBy("source", "slice", "rest", "key").agg(
        F.sum("size").alias("size")
    )
    first_excluded_key = expr("min(key) FILTER (WHERE before + size / 2 > rest)")
    cutoff = coalesce(first_excluded_key, (F.max("slice") + 1) / SLICES_PER_LOG_UNIT)
    cutoffs = (
        _with_preceding_size(key_sizes, "key")
        .groupBy("source")
        .agg(cutoff.alias("cutoff"))
    )
    return _null_safe_join(targets, cutoffs, "left")


def _with_target_sizes(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, with single-pass water-filling.

    Sources are ordered by when they reach their cap. Assuming that all preceding sources are capped
    gives each row a candidate level (remaining budget per unit of weight); the maximum is correct.
    """
    weight = when(col("weight") > 0, col("weight"))
    cap = when(weight.isNotNull(), col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    global_window = Window.partitionBy(lit(0))
    saturation_window = global_window.orderBy(cap / weight, "source")
    allocated = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum(weight).over(
        global_window.orderBy((cap / weight).desc(), desc("source"))
    )
    level = (
        F.sum("source_size").over(global_window) * scale - allocated
    ) / remaining_weight
    share = coalesce(weight * F.max("level").over(global_window), lit(0.0))
    return sources.withColumn("level", level).withColumn("target", least(cap, share))


def _with_preceding_size(df: DataFrame, order_col: str) -> DataFrame:
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
    return df.withColumn("before", running_total - col("size"))


def _null_safe_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all common columns using null-safe equality."""
    right_aliases = {
        name: f"other_{name}" for name in left.columns if name in right.columns
    }
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
