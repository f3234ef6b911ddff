"""Read text tables: plain, escaped and nested delimited text, and quoted CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, when

from lakewarden.frames import create_local_df, get_size_in_bytes
from lakewarden.functions.delimited import split_line, decode_columns
from lakewarden.functions.sql import literal, evaluate_once, quote
from lakewarden.session import limit_listing_parallelism
from lakewarden.spec import Column, TableSpec, columns_to_ddl
from lakewarden.storage import exists, escape_glob

LINE = Column("line")
BYTE_ORDER_MARK = "\ufeff"
# Identify a line's source file and input split; required by `line_numbers_sql`.
SPLIT_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")

# File extensions that readers recognize as compressed.
_COMPRESSED_FILE_PATTERN = literal(r"\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd)$")


def scan_text(
    spark: SparkSession, spec: TableSpec, where: str | None = None
) -> DataFrame:
    """Read a text table, parsing fields by position according to its row format and properties.

    ``where`` is a predicate on the partition keys; non-matching partitions are pruned.
    """
    return decode_lines(scan_lines(spark, spec, where).drop("file_path"), spec)


def scan_lines(
    spark: SparkSession,
    spec: TableSpec,
    where: str | None = None,
    folders: Sequence[str] | None = None,
    *,
    file_column: str = "file_path",
    marked: Sequence[str] = (),
) -> DataFrame:
    """Read a text table's non-header lines as ``line``, the partition keys and ``file_path``.

    If ``folders`` is given, only those folders are listed and read, and they must exist. Files
    with the same ``file_column`` value are parts of one logical file with a single header. Readers
    strip the byte order mark (BOM); it is restored for the files in ``marked``, as detected by
    `compute_file_stats`.
    """
    schema = columns_to_ddl((LINE, *spec.partition_keys))
    if folders is None:
        folders = [spec.location] if exists(spark, spec.location) else []
    paths = [escape_glob(folder) for folder in folders]
    reader = spark.read.schema(schema)
    if spec.partition_keys:
        reader = reader.option("basePath", spec.location)
    with limit_listing_parallelism(spark):
        lines = reader.text(paths, lineSep=spec.delimiters.line) if paths else None
    # With empty input, Spark discovers no partitions and treats the keys as data columns.
    if lines is None or not get_size_in_bytes(lines):
        return create_local_df(spark, [], f"{schema}, file_path string")
    lines = lines.filter(where or "true").select("*", *SPLIT_METADATA_COLUMNS)
    if spec.header_lines:
        lines = spark.sql(
            skip_header_sql("{lines}", spec.header_lines, file_column), lines=lines
        )
    elif marked:
        needs_bom = (col("_number") == 1) & col("file_path").isin(*marked)
        bom_prefix = when(needs_bom, BYTE_ORDER_MARK).otherwise("")
        lines = spark.sql(line_numbers_sql("{lines}", 1, "file_path"), lines=lines)
        lines = lines.withColumn(LINE.name, concat(bom_prefix, LINE.name))
    return lines.select(LINE.name, *map(quote, spec.key_names), "file_path")


def skip_header_sql(
    relation: str, num_lines: int, file_column: str = "file_path"
) -> str:
    """Return SQL that selects from ``relation``, skipping the first ``num_lines`` of each file."""
    return f"SELECT * FROM ({line_numbers_sql(relation, num_lines, file_column)}) WHERE _number > {num_lines}"


def line_numbers_sql(relation: str, num_lines: int, file_column: str) -> str:
    """Return SQL that numbers the first ``num_lines`` lines of each file in a ``_number`` column.

    All other lines get a value greater than ``num_lines``. Lines are ordered by part file (shorter
    names first, so 9 precedes 10), then by input split. Each task emits only its first few lines,
    from which the hashes of each file's leading lines are broadcast. That costs a few bytes per
    file, less than the file listing. Only lines with a matching hash are shuffled and numbered.
    The result does not depend on how files are split.
    """
    row_number_sql = f"""row_number() OVER (PARTITION BY {quote(file_column)}
        ORDER BY length(file_path), file_path, file_block_start, monotonically_increasing_id())"""
    hashed_sql = f"(SELECT *, xxhash64(file_path, line) AS _hash FROM {relation})"
    join_clause = f"""(SELECT _hash AS _first FROM (SELECT _hash, {row_number_sql} AS _number FROM {hashed_sql})
        WHERE _number <= {num_lines}) AS first_lines ON _hash = _first"""
    return f"""
        SELECT /*+ BROADCAST(first_lines) */ *, {row_number_sql} AS _number
        FROM {hashed_sql} LEFT SEMI JOIN {join_clause}
        UNION ALL
        SELECT /*+ BROADCAST(first_lines) */ *, {num_lines + 1} AS _number
        FROM {hashed_sql} LEFT ANTI JOIN {join_clause}"""


def compute_file_stats(
    spark: SparkSession, paths: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Compute ``line_count`` and ``character_count`` for each non-empty file under ``paths``.

    ``marked`` is true if the file starts with a byte order mark (BOM), which counts as a
    character. Readers strip the BOM, so it is detected by comparing the file size with the total
    bytes in its lines. To make that possible, lines are split on LF only by default, and
    CR-terminated lines are counted afterwards.
    """
    separator = line_sep or "\n"
    reader = spark.read.option("recursiveFileLookup", "true")
    with limit_listing_parallelism(spark):
        lines = reader.text([escape_glob(path) for path in paths], lineSep=separator)
    cr_count = r"octet_length(value) - octet_length(replace(value, '\r', ''))"
    inner_cr_count = rf"{cr_count} - int(endswith(value, '\r'))"
    if line_sep:
        cr_count = inner_cr_count = "0"
    total_line_bytes = f"sum(octet_length(value) + {len(separator.encode())})"
    has_bom = f"file_size > {total_line_bytes} AND NOT file_path RLIKE {_COMPRESSED_FILE_PATTERN}"
    return (
        lines.select("value", "_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .agg(
            expr(f"count(*) + sum({inner_cr_count})").alias("line_count"),
            expr(f"sum(length(value) - ({cr_count})) + int({has_bom})").alias(
                "character_count"
            ),
            expr(has_bom).alias("marked"),
        )
    )


def decode_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``line`` into the table's data columns, followed by any other input columns."""
    passthrough_columns = [quote(name) for name in lines.columns if name != LINE.name]
    fields_df = lines.filter(data_row_predicate(spec)).selectExpr(
        split_fields_sql(spec), *passthrough_columns
    )
    return fields_df.selectExpr(*decode_columns("_fields", spec), *passthrough_columns)


def data_row_predicate(spec: TableSpec) -> str:
    """Return a SQL predicate on ``line`` that matches data rows. Only CSV skips blank lines."""
    return "trim(line) <> ''" if spec.is_csv else "true"


def split_fields_sql(spec: TableSpec) -> str:
    """Return SQL that splits ``line`` into a ``_fields`` column."""
    return f"{evaluate_once(split_line('line', spec))} AS _fields"
