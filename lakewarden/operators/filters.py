"""Cell filters: a named row predicate and a list of excluded columns for one table.

A row matches a filter only if the predicate is true when evaluated on unmasked values.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column as Expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, when, xxhash64

from lakewarden.frames import (
    iter_control_rows,
    iter_chunks,
    materialize,
    run_concurrently,
    salted_join,
    prepare_for_skew_join,
    union_all,
)
from lakewarden.functions.json import decode_string
from lakewarden.functions.sql import literal, quote
from lakewarden.operators.definitions import TABLE
from lakewarden.session import session_settings
from lakewarden.sources.sheets import cell, list_cell
from lakewarden.sources.tables import (
    clear_partitions,
    partition_path,
    replacing_partitions,
    list_partitions,
    write_table,
)
from lakewarden.spec import Column, TableSpec

FILTER = [*TABLE, "filter_name"]
EXTRACTS_PER_SCAN = 256

# Hundreds of predicates in one generated method would be too large for the JVM to compile.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# A task writes this many extracts concurrently before it falls back to sorting its wide rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "12"}
# Parquet requires at least one column, so an extract that excludes them all gets this null column.
_PLACEHOLDER_COLUMN = Column("_no_columns", "boolean")


def merge_cell_filters(filters: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply create and delete requests to the filters, using the latest by ``seq`` per filter."""
    changes = requests.selectExpr(
        f"{cell('DB')} AS db_name",
        f"{cell('TABLE')} AS table_name",
        f"{cell('FILTER')} AS filter_name",
        f"{decode_string(cell('EXPRESSION'))} AS row_expression",
        f"{list_cell('EXCLUDED')} AS excluded_columns",
        "seq",
        "script = 'delete_filters' AS deleted",
    )
    # Any request takes precedence over the stored filter, regardless of the stored seq.
    latest_expr = "max(struct(deleted IS NOT NULL, seq, deleted, row_expression, excluded_columns))"
    return (
        union_all([filters, changes])
        .groupBy(*FILTER)
        .agg(expr(latest_expr).alias("last"))
        .filter("last.deleted IS NOT TRUE")
        .select(*FILTER, "last.row_expression", "last.excluded_columns", "last.seq")
    )


def filter_by_table(policy: DataFrame, database: str, table: str) -> DataFrame:
    """Return the policy rows for the given table."""
    return policy.filter(
        f"db_name = {literal(database)} AND table_name = {literal(table)}"
    )


def apply_row_filter(df: DataFrame, row_expression: str) -> DataFrame:
    """Filter rows by a stored predicate, which is pushed down to the scan like any other filter."""
    return df.filter(expr(row_expression))


def any_of(predicates: Sequence[str]) -> Expression:
    """Build a balanced OR tree, parsing each predicate separately so none can alter another."""
    if len(predicates) == 1:
        return expr(predicates[0])
    mid = len(predicates) // 2
    return any_of(predicates[:mid]) | any_of(predicates[mid:])


def exclude_columns(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, so that they can be neither selected nor filtered on."""
    excluded_names = set(excluded)
    return hide_dropped_columns(
        df.selectExpr(
            *(quote(name) for name in df.columns if name not in excluded_names)
        )
    )


def hide_dropped_columns(df: DataFrame) -> DataFrame:
    """Alias a projection. Without an alias, a later filter could still resolve dropped columns."""
    return df.alias("governed")


def build_extracts_spec(folder: str, columns: Sequence[Column]) -> TableSpec:
    """Build one table spec for all extracts in a folder. An extract's missing columns are null."""
    return TableSpec(
        "extracts", tuple(columns), (Column("filter_name"),), folder, "parquet"
    )


def write_filter_extracts(
    df: DataFrame, filters: DataFrame, folder: str
) -> dict[str, list[str]]:
    """Write what each filter shows of ``df`` to ``folder/filter_name=<name>``, replacing it.

    Filters that keep the same columns share one scan. The extract of a filter that no longer
    exists is replaced with an empty one. Returns the columns of each extract.
    """
    spark, columns_by_filter = df.sparkSession, {}
    with session_settings(spark, _CODEGEN_LIMIT_CONF | _CONCURRENT_WRITERS_CONF):
        for chunk in iter_chunks(iter_control_rows(filters)):
            columns_by_filter |= _write_extracts(df, chunk, folder)
    empty_spec = build_extracts_spec(folder, [_PLACEHOLDER_COLUMN])
    stale_partitions = (
        p
        for p in list_partitions(spark, empty_spec)
        if p["filter_name"] not in columns_by_filter
    )
    clear_partitions(
        spark,
        empty_spec,
        (partition_path(empty_spec, values) for values in stale_partitions),
    )
    return columns_by_filter


def count_visible(
    df: DataFrame, principal_filters: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Count the rows of ``df`` and the non-null values of ``columns`` visible to each principal.

    ``principal_filters`` has one row per principal and filter, and ``columns`` maps output names
    to source columns. The table is scanned once and aggregated to a count per combination of
    matched predicates. Those counts are joined to each distinct filter set once, however many
    principals share it. Predicates, combinations and sets are keyed by hash, and the join is
    salted to spread sets that share a predicate across tasks.
    """
    predicate_rows = iter_control_rows(
        principal_filters.select("row_expression").distinct()
    )
    predicates = sorted(row["row_expression"] for row in predicate_rows)
    matched_hashes = array(*(when(expr(sql), xxhash64(lit(sql))) for sql in predicates))
    count_columns = {"visible_rows": "*", **columns}
    with session_settings(df.sparkSession, _CODEGEN_LIMIT_CONF):
        combinations = materialize(
            df.groupBy(matched_hashes.cast("array<bigint>").alias("passed"))
            .agg(*(count(column).alias(name) for name, column in count_columns.items()))
            .withColumn("combination", xxhash64("passed"))
            .selectExpr(
                "combination",
                *count_columns,
                "explode(array_compact(passed)) AS predicate",
            ),
            "predicates-passed",
        )
    rule_fields = [
        "xxhash64(row_expression) AS predicate",
        "true AS shows_visible_rows",
    ] + [
        f"NOT array_contains(excluded_columns, {literal(column)}) AS shows_{name}"
        for name, column in columns.items()
    ]
    principals = (
        principal_filters.groupBy("principal")
        .agg(
            count("*").alias("filter_count"),
            expr(f"sort_array(collect_set(struct({', '.join(rule_fields)})))").alias(
                "rules"
            ),
        )
        .withColumn("rule_set", xxhash64("rules"))
    )
    rules = principals.selectExpr("rule_set", "inline(rules)").distinct()
    rule_set_counts = (
        salted_join(rules, combinations, "predicate", by="rule_set")
        .groupBy("rule_set", "combination")
        .agg(
            *(
                expr(f"max(IF(shows_{name}, {name}, 0)) AS {name}")
                for name in count_columns
            )
        )
        .groupBy("rule_set")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return principals.join(
        prepare_for_skew_join(rule_set_counts), "rule_set", "left"
    ).selectExpr(
        "principal",
        "filter_count",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
    )


def _write_extracts(
    df: DataFrame, filters: list[dict], folder: str
) -> dict[str, list[str]]:
    spark = df.sparkSession
    filters_by_schema = defaultdict(list)
    columns = [Column(*field) for field in df.dtypes]
    for cell_filter in filters:
        visible_columns = tuple(
            column
            for column in columns
            if column.name not in cell_filter["excluded_columns"]
        )
        filters_by_schema[visible_columns].append(cell_filter)

    def write_batch(visible_columns: tuple[Column, ...], batch: Sequence[dict]) -> None:
        spec = build_extracts_spec(folder, visible_columns or [_PLACEHOLDER_COLUMN])
        predicates = {
            cell_filter["filter_name"]: cell_filter["row_expression"]
            for cell_filter in batch
        }
        matched_filters = array(
            *(when(expr(sql), name) for name, sql in predicates.items())
        )
        extract_df = (
            df.filter(any_of(list(predicates.values())))
            .withColumn("filter_name", explode(matched_filters))
            .filter("filter_name IS NOT NULL")
            .withColumn(
                _PLACEHOLDER_COLUMN.name, lit(None).cast(_PLACEHOLDER_COLUMN.type)
            )
        )
        with replacing_partitions(spark, spec, batch, create=True):
            write_table(extract_df, spec, clustered=True)

    writes = [
        partial(write_batch, visible_columns, batch)
        for visible_columns, filter_group in filters_by_schema.items()
        for batch in batched(filter_group, EXTRACTS_PER_SCAN)
    ]
    run_concurrently(spark, writes)
    return {
        cell_filter["filter_name"]: [column.name for column in visible_columns]
        for visible_columns, filter_group in filters_by_schema.items()
        for cell_filter in filter_group
    }
