"""Partition projection: compute partition paths from declared ranges instead of listing files.

A table with ``projection.enabled`` configures each partition key ``K`` in its properties.
``projection.K.type`` is ``enum`` (with ``values``), ``integer`` (with ``range`` and optionally
``interval`` and ``digits``) or ``date`` (with a ``range`` of days). ``storage.location.template``
defines the partition paths when they do not follow the Hive-style ``K=value`` layout.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lakewarden.frames import iter_control_rows, iter_chunks, create_local_df, union_all
from lakewarden.functions.properties import property_map
from lakewarden.functions.sql import let, literal, evaluate_once, percent_decode, quote
from lakewarden.operators.definitions import specs_to_df
from lakewarden.sources.tables import DATA_SOURCES, empty_table, read_files
from lakewarden.sources.text import decode_lines, scan_lines
from lakewarden.spec import TableSpec, columns_to_ddl
from lakewarden.storage import filter_existing_paths, qualify_path

PARTITIONS_PER_BLOCK = 10_000

# SQL for the value at ``_index`` in a partition key's ``_domain``, as built by `_key_domain`.
_KEY_VALUE = """CASE _domain.kind
    WHEN 'enum' THEN _domain.choices[CAST(_index AS int)]
    WHEN 'date' THEN CAST(date_from_unix_date(CAST(_domain.low + _index AS int)) AS string)
    ELSE format_string(
        concat('%0', greatest(_domain.digits, 1), 'd'), _domain.low + _index * _domain.step) END"""


def expand_projected_partitions(tables_df: DataFrame) -> DataFrame:
    """Return the ``key_values``, ``partition_name`` and ``folder`` of each projected partition.

    Each table's partitions are numbered, and each number is decoded into one value per key. Blocks
    of numbers are repartitioned first so that no single task expands a very large table. A key
    with missing or invalid settings has no values, so its table yields no partitions.
    """
    projected_df = (
        tables_df.filter("size(partition_keys) > 0")
        .withColumn("settings", expr(property_map("properties")))
        .filter("lower(settings['projection.enabled']) = 'true'")
        .selectExpr(
            "db_name",
            "table_name",
            "location",
            "settings['storage.location.template'] AS template",
            evaluate_once(f"transform(partition_keys.name, _key -> {_key_domain()})")
            + " AS domains",
        )
        .withColumn("total", expr(_product("domains.size")))
        .filter("total > 0")
    )
    blocks_df = projected_df.withColumn(
        "block", expr(f"explode(sequence(0L, total - 1, {PARTITIONS_PER_BLOCK}L))")
    ).repartition(tables_df.sparkSession.sparkContext.defaultParallelism)
    block_end = f"least(block + {PARTITIONS_PER_BLOCK}, total) - 1"
    numbered_df = blocks_df.withColumn(
        "number", expr(f"explode(sequence(block, {block_end}))")
    )
    value_index = (
        f"(number div {_product('slice(domains.size, 1, _at)')}) % _domain.size"
    )
    key_values = f"transform(domains, (_domain, _at) -> {let('_index', value_index, _KEY_VALUE)})"
    partition_name = "array_join(zip_with(domains.name, key_values, (k, v) -> concat(k, '=', v)), '/')"
    templated_path = f"""aggregate(sequence(0, size(domains) - 1), template, (_path, _at) ->
        replace(_path, concat({literal("${")}, domains[_at].name, '}}'), key_values[_at]))"""
    return (
        numbered_df.withColumn("key_values", expr(key_values))
        .withColumn("partition_name", expr(partition_name))
        .selectExpr(
            "db_name",
            "table_name",
            "key_values",
            "partition_name",
            f"coalesce({templated_path}, concat(location, '/', partition_name)) AS folder",
        )
    )


def scan_projected(
    spark: SparkSession, spec: TableSpec, where: str | None = None
) -> DataFrame:
    """Read the projected partitions that match ``where``, a predicate on the partition keys.

    Only matching directories are accessed, and a missing one is treated as an empty partition.
    Partition values are not stored in the files, so each row takes them from its directory.
    """
    key_exprs = [
        f"CAST(key_values[{i}] AS {key.value_type}) AS {quote(key.name)}"
        for i, key in enumerate(spec.partition_keys)
    ]
    projected_df = expand_projected_partitions(specs_to_df(spark, [spec], ""))
    pruned_df = projected_df.selectExpr("folder AS _folder", *key_exprs).filter(
        where or "true"
    )
    existing_partitions = _find_existing_partitions(
        spark, iter_control_rows(pruned_df.hint("rebalance"))
    )
    chunk_dfs = [
        _read_partitions(spark, spec, chunk)
        for chunk in iter_chunks(existing_partitions)
    ]
    return union_all(chunk_dfs) if chunk_dfs else empty_table(spark, spec)


def _find_existing_partitions(
    spark: SparkSession, partitions: Iterator[dict]
) -> Iterator[dict]:
    """Yield partitions whose ``_folder`` exists, qualifying the path as Spark readers report it."""
    for chunk in iter_chunks(partitions):
        existing_paths = set(
            filter_existing_paths(spark, {partition["_folder"] for partition in chunk})
        )
        for partition in chunk:
            if partition["_folder"] in existing_paths:
                yield {
                    **partition,
                    "_folder": qualify_path(spark, partition["_folder"]),
                }


def _read_partitions(
    spark: SparkSession, spec: TableSpec, partitions: list[dict]
) -> DataFrame:
    df = _read_folders(
        spark, spec, sorted({partition["_folder"] for partition in partitions})
    )
    folder_expr = "left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)) - 1)"
    partitions_df = create_local_df(
        spark, partitions, f"_folder string, {columns_to_ddl(spec.partition_keys)}"
    )
    return (
        df.withColumn("_folder", expr(percent_decode(folder_expr)))
        .join(broadcast(partitions_df), "_folder")
        .selectExpr(*map(quote, spec.column_names))
    )


def _read_folders(
    spark: SparkSession, spec: TableSpec, folders: list[str]
) -> DataFrame:
    partition_spec = spec.one_partition(folders[0])
    if spec.is_text:
        return decode_lines(
            scan_lines(spark, partition_spec, folders=folders), partition_spec
        )
    if spec.storage_format not in DATA_SOURCES:
        raise ValueError(
            f"{spec.name}: {spec.storage_format} tables cannot be projected"
        )
    return read_files(spark, partition_spec, folders).select("*", "_metadata.file_path")


def _key_domain() -> str:
    """Build a SQL struct of the projection settings for ``_key``, with cardinality as ``size``."""

    def setting_sql(name: str) -> str:
        return f"settings[concat('projection.', lower(_key), '.{name}')]"

    def range_bound_sql(group_index: int) -> str:
        raw_bound = f"regexp_extract({setting_sql('range')}, '^ *([^, ]+) *, *([^, ]+) *$', {group_index})"
        iso_date = (
            f"regexp_extract({raw_bound}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', 0)"
        )
        return f"""CASE {projection_type} WHEN 'integer' THEN try_cast({raw_bound} AS bigint)
            WHEN 'date' THEN unix_date(try_cast({iso_date} AS date)) END"""

    def int_setting_sql(name: str, default: int) -> str:
        raw_value = f"IF({projection_type} = 'integer', {setting_sql(name)}, NULL)"
        return f"try_cast(coalesce({raw_value}, '{default}') AS int)"

    projection_type = f"lower({setting_sql('type')})"
    parsed_settings = f"""struct(
        array_distinct(split(nullif({setting_sql("values")}, ''), ',', -1)) AS choices,
        {range_bound_sql(1)} AS low, {range_bound_sql(2)} AS high,
        {int_setting_sql("interval", 1)} AS step, {int_setting_sql("digits", 0)} AS digits)"""
    cardinality = f"""CASE WHEN {projection_type} = 'enum' THEN coalesce(array_size(_d.choices), 0)
        WHEN _d.low <= _d.high AND _d.step > 0 AND _d.digits >= 0
        THEN (_d.high - _d.low) div _d.step + 1 ELSE 0 END"""
    domain_fields = f"_key AS name, {projection_type} AS kind, _d.choices, _d.low, _d.step, _d.digits"
    return let("_d", parsed_settings, f"struct({domain_fields}, {cardinality} AS size)")


def _product(array_expr: str) -> str:
    return f"aggregate({array_expr}, 1L, (_so_far, _next) -> _so_far * _next)"
