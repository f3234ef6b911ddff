"""Data quality checks for campus deliveries and loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from lakewarden.frames import (
    create_local_df,
    materialize,
    repartition_if_small,
    union_all,
)
from lakewarden.functions.delimited import split_line, decode_field_texts
from lakewarden.functions.sql import let, literal, literal_list, evaluate_once, quote
from lakewarden.functions.typed import changed_columns, cast_text
from lakewarden.lake import Lake
from lakewarden.operators import conform
from lakewarden.operators.conform import case_by_feed, line_violations
from lakewarden.operators.deliveries import (
    get_current_deliveries,
    join_lines_to_files,
    rank_deliveries,
)
from lakewarden.registrations import (
    CAMPUS,
    FEEDS,
    IS_KNOWN_STUDENT,
    PARTITION_COLUMNS,
    RECORD_TYPE,
    STUDENT_ID,
    TERM,
    YEAR,
)
from lakewarden.sources.text import decode_lines
from lakewarden.spec import Feed

RENAMED_COLUMNS = tuple(
    dict.fromkeys(name for feed in FEEDS for name in feed.renames.values())
)


def cast_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type violations in each current delivery by column and reason, with an example."""
    return (
        _load_current_lines(Lake(spark, data_dir))
        .selectExpr(
            *PARTITION_COLUMNS, f"inline({case_by_feed(FEEDS, line_violations)})"
        )
        .groupBy(*PARTITION_COLUMNS, "column_name", "reason")
        .agg(count("*").alias("violations"), F.min("value").alias("example"))
    )


def conform_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (STUDENT_ID, *RENAMED_COLUMNS),
) -> DataFrame:
    """Return the raw values of the current deliveries under the typed schema's column names.

    Use this to look up the original value when a cast produced null.
    """
    lines = _load_current_lines(Lake(spark, data_dir))

    def conform_feed(feed: Feed) -> DataFrame:
        raw_df = decode_lines(lines.filter(col("feed") == feed.name), feed.raw)
        return conform.conform_columns(raw_df, feed.typed, feed.renames)

    return union_all(map(conform_feed, FEEDS)).select(*PARTITION_COLUMNS, *columns)


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank, filled and distinct counts and the maximum length of each raw field.

    Values are pre-aggregated within each task. Most fields are low-cardinality codes, so the
    shuffle, which is partitioned by value, consists mostly of names and student IDs.
    """
    lines = _load_current_lines(Lake(spark, data_dir))
    value_counts = union_all(_count_field_values(lines, feed) for feed in FEEDS)
    profile = value_counts.groupBy(RECORD_TYPE, "field_no").agg(
        expr("sum(IF(value IS NULL, n, 0))").alias("null_count"),
        expr("sum(IF(value = '', n, 0))").alias("blank_count"),
        expr("sum(IF(value <> '', n, 0))").alias("filled_count"),
        expr("count_if(value <> '')").alias("distinct_count"),
        expr("nullif(max(length(value)), 0)").alias("max_length"),
    )
    field_rows = (
        {RECORD_TYPE: feed.name, "field_no": field_no, "field_name": field.name}
        for feed in FEEDS
        for field_no, field in enumerate(feed.raw.columns, start=1)
    )
    field_names = create_local_df(
        spark, field_rows, f"{RECORD_TYPE} string, field_no int, field_name string"
    )
    return broadcast(field_names).join(profile, [RECORD_TYPE, "field_no"])


def delivery_corrections_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added, removed or changed between each partition's last two deliveries.

    Only the student ID is parsed from every line. Lines are split and compared column by column
    only when their raw text differs between the two deliveries.
    """
    lake = Lake(spark, data_dir)
    last_two_deliveries = (
        rank_deliveries(lake.table("landing_files"), FEEDS)
        .withColumn(
            "deliveries",
            count("*").over(Window.partitionBy("feed", *PARTITION_COLUMNS)),
        )
        .filter("deliveries >= 2 AND recency <= 2")
    )
    lines = join_lines_to_files(lake.table("landing_lines"), last_two_deliveries)
    changed_lines = (
        lines.selectExpr(
            "*",
            f"{evaluate_once(case_by_feed(FEEDS, _student_number_sql))} AS {STUDENT_ID}",
        )
        .filter(IS_KNOWN_STUDENT)
        .groupBy("feed", *PARTITION_COLUMNS, STUDENT_ID)
        .agg(
            expr("max_by(line, line_no) FILTER (WHERE recency = 1)").alias("current"),
            expr("max_by(line, line_no) FILTER (WHERE recency = 2)").alias("earlier"),
        )
        .filter("NOT current <=> earlier")
    )

    def changed_columns_sql(feed: Feed) -> str:
        field_texts = (
            decode_field_texts(line_col, feed.raw)
            for line_col in ("current", "earlier")
        )
        return f"array_join({changed_columns(*field_texts, feed.field_targets)}, ',')"

    return changed_lines.selectExpr(
        *PARTITION_COLUMNS,
        STUDENT_ID,
        "CASE WHEN earlier IS NULL THEN 'added' WHEN current IS NULL THEN 'removed'"
        " ELSE 'changed' END AS difference",
        f"{evaluate_once(case_by_feed(FEEDS, changed_columns_sql))} AS changed_columns",
    ).filter("NOT changed_columns <=> ''")


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each term, campus and file type as delivered, empty, previously loaded or missing.

    Expected partitions are built from all terms and campuses seen in deliveries or loaded data.
    Term codes have five digits and campus codes have two, which bounds both collected sets.
    """
    lake = Lake(spark, data_dir)
    line_counts = (
        lake.table("landing_lines").groupBy("file_id").agg(count("*").alias("lines"))
    )
    deliveries = rank_deliveries(lake.table("landing_files"), FEEDS)
    loaded = union_all(
        lake.table(feed.typed.name).select(*PARTITION_COLUMNS) for feed in FEEDS
    )
    observed = union_all(
        [
            deliveries.join(line_counts, "file_id", "left"),
            loaded.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("loaded_rows")),
        ]
    )
    observed = materialize(observed, "partitions")
    terms = collect_set(struct(YEAR, TERM))
    campuses = collect_set(CAMPUS)
    expected = (
        observed.agg(terms.alias("terms"), campuses.alias("campuses"))
        .selectExpr("inline(terms)", "campuses")
        .selectExpr(YEAR, TERM, f"explode(campuses) AS {CAMPUS}")
        .selectExpr(
            "*",
            f"explode(array({literal_list(f.name for f in FEEDS)})) AS {RECORD_TYPE}",
        )
    )
    partition_stats = (
        union_all([observed, expected])
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("file_id").alias("deliveries"),
            expr("max(lines) FILTER (WHERE recency = 1)").alias("lines"),
            F.max("loaded_rows").alias("loaded_rows"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return partition_stats.selectExpr(
        *PARTITION_COLUMNS,
        """CASE WHEN lines > 0 THEN 'delivered' WHEN deliveries > 0 THEN 'empty'
            WHEN loaded_rows > 0 THEN 'loaded' ELSE 'missing' END AS status""",
        "deliveries",
        "coalesce(IF(deliveries > 0, lines, loaded_rows), 0) AS row_count",
        "last_arrival",
    )


def audit_loaded_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partition key mismatches, unidentified rows and duplicate students per partition.

    A student's rows are compared by a 64-bit hash to avoid shuffling the wide rows.
    """
    lake = Lake(spark, data_dir)
    mismatch_checks = {
        "wrong_campus": f"file_campus_registered_code <> {CAMPUS}",
        "wrong_term": f"file_term_registered_code <> {TERM}",
        "wrong_year": f"file_year_registered <> CAST({YEAR} AS int) % 100",
    }
    rows = union_all(
        lake.table(feed.typed.name).selectExpr(
            *PARTITION_COLUMNS,
            f"IF({IS_KNOWN_STUDENT}, {STUDENT_ID}, NULL) AS student",
            f"{_row_hash_sql(feed)} AS fingerprint",
            *(f"{condition} AS {name}" for name, condition in mismatch_checks.items()),
        )
        for feed in FEEDS
    )
    student_stats = rows.groupBy(*PARTITION_COLUMNS, "student").agg(
        count("*").alias("rows"),
        *(count_if(name).alias(name) for name in mismatch_checks),
        expr("min(fingerprint) <> max(fingerprint)").alias("conflicting"),
    )
    return student_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        *(F.sum(name).alias(name) for name in mismatch_checks),
        expr("sum(IF(student IS NULL, rows, 0))").alias("unidentified"),
        expr("count(student) FILTER (WHERE rows > 1)").alias("repeated_students"),
        expr("count(student) FILTER (WHERE conflicting)").alias("conflicting_students"),
    )


def _load_current_lines(lake: Lake) -> DataFrame:
    current_deliveries = get_current_deliveries(lake.table("landing_files"), FEEDS)
    return join_lines_to_files(
        repartition_if_small(lake.table("landing_lines")), current_deliveries
    )


def _count_field_values(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count occurrences of each trimmed ``value`` per field, treating missing fields as null."""
    num_fields = len(feed.raw.columns)
    null_marker = literal(feed.raw.delimiters.null)
    padded_sql = f"concat({split_line('line', feed.raw)}, array_repeat({null_marker}, {num_fields}))"
    return (
        lines.filter(col("feed") == feed.name)
        .selectExpr(
            f"posexplode(slice({padded_sql}, 1, {num_fields})) AS (position, text)"
        )
        .selectExpr(
            "position + 1 AS field_no",
            f"IF(text = {null_marker}, NULL, trim(text)) AS value",
        )
        .groupBy("field_no", "value")
        .agg(count("*").alias("n"))
        .withColumn(RECORD_TYPE, lit(feed.name))
    )


def _student_number_sql(feed: Feed) -> str:
    """Build SQL that extracts the typed student ID from ``line`` without splitting later fields."""
    delimiters = feed.raw.delimiters
    index, column = next(
        (i, c) for i, c in enumerate(feed.field_targets) if c and c.name == STUDENT_ID
    )
    separator = literal(delimiters.field)
    field_sql = f"split_part(substring_index(line, {separator}, {index + 1}), {separator}, {index + 1})"
    return let(
        "_text",
        f"nullif({field_sql}, {literal(delimiters.null)})",
        cast_text("_text", column),
    )


def _row_hash_sql(feed: Feed) -> str:
    """Build SQL that hashes a row, adding a null flag per column because xxhash64 skips nulls."""
    column_names = (quote(column.name) for column in feed.typed.columns)
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in column_names)})"
