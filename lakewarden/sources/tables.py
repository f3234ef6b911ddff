"""Read and write tables in the storage format declared by their spec."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from lakewarden.frames import run_concurrently, scoped_partition_size
from lakewarden.functions.delimited import encode_line
from lakewarden.functions.sql import literal, quote
from lakewarden.sources.containers import (
    CONTAINER_SERDES,
    read_container,
    write_container,
)
from lakewarden.sources.text import LINE, scan_text
from lakewarden.spec import Column, TableSpec
from lakewarden.storage import (
    child_names,
    filter_existing_paths,
    exists,
    list_files_recursive,
    join_path,
    partition_folder_name,
    qualify_path,
    map_concurrently,
    escape_glob,
)

# The Spark data source for each format that has one. Avro is referenced by class name because
# its short name is only registered when the optional module is installed.
DATA_SOURCES = {
    "textfile": "text",
    "parquet": "parquet",
    "orc": "orc",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}


def read_table(
    spark: SparkSession,
    spec: TableSpec,
    where: str = "true",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read a table with its declared schema. The result is empty if nothing has been written yet.

    ``where`` is a predicate on the partition keys. For Parquet, ORC and Avro, downstream filters
    and projections are also pushed down to the scan.
    """
    storage_format = spec.storage_format
    if not exists(spark, spec.location):
        return empty_table(spark, spec).selectExpr(*columns)
    if storage_format in CONTAINER_SERDES:
        return read_container(spark, spec, where, columns)
    if spec.is_text:
        return scan_text(spark, spec, where).selectExpr(*columns)
    return read_files(spark, spec, [spec.location]).filter(where).selectExpr(*columns)


def read_files(
    spark: SparkSession, spec: TableSpec, folders: Sequence[str]
) -> DataFrame:
    """Read the Parquet, ORC or Avro files in the given folders."""
    stored_spec = with_stored_types(spec)
    paths = [escape_glob(folder) for folder in folders]
    df = spark.read.load(paths, DATA_SOURCES[spec.storage_format], stored_spec.schema)
    return (
        df
        if stored_spec.schema == spec.schema
        else df.to(StructType.fromDDL(spec.schema))
    )


def with_stored_types(spec: TableSpec) -> TableSpec:
    """Return the spec with its physical column types. Avro has no integer type below 32 bits."""
    if spec.storage_format != "avro":
        return spec
    narrow_int_types = ("tinyint", "smallint")
    widened = (
        replace(c, type="int") if c.value_type in narrow_int_types else c
        for c in spec.columns
    )
    return replace(spec, columns=tuple(widened))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {c.value_type}) AS {quote(c.name)}" for c in spec.all_columns
    )
    return spark.range(0).selectExpr(*null_columns)


def write_table(df: DataFrame, spec: TableSpec, *, clustered: bool = False) -> None:
    """Write ``df`` with the declared format and compression.

    Partitioned tables use dynamic partition overwrite: only partitions with rows in ``df`` are
    replaced. They are staged and swapped in on job commit, so the write is idempotent. A null or
    empty partition value is an error. Pass ``clustered`` to skip the rebalance when each task
    already holds only a few partitions.
    """
    if spec.header_lines:
        raise ValueError(f"{spec.name}: a table with header lines can only be read")
    if spec.partition_keys and not clustered:
        with scoped_partition_size(df):
            write_table(cluster_by_partition(df, spec), spec, clustered=True)
    elif spec.is_text:
        line_sql = f"{encode_line(spec)} AS line"
        write_lines(df.selectExpr(line_sql, *map(quote, spec.key_names)), spec)
    elif spec.storage_format in CONTAINER_SERDES:
        write_container(_add_partition_key_check(df, spec, spec.columns), spec)
    else:
        _build_writer(_add_partition_key_check(df, spec, spec.columns), spec).save(
            spec.location
        )


def write_lines(lines: DataFrame, spec: TableSpec) -> None:
    """Write the ``line`` column verbatim to a text table, overwriting the affected partitions."""
    checked_df = _add_partition_key_check(lines, spec, [LINE])
    _build_writer(checked_df, spec).option(
        "lineSep", spec.delimiters.line or "\n"
    ).save(spec.location)


def cluster_by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebalance by partition key, splitting large partitions and coalescing small ones."""
    return df.hint("rebalance", *spec.key_names) if spec.partition_keys else df


@contextmanager
def replacing_partitions(
    spark: SparkSession,
    spec: TableSpec,
    partitions: Iterable[Mapping[str, str]],
    *,
    create: bool = False,
) -> Iterator[None]:
    """Wrap a write so that ``partitions`` are overwritten even if it produces no rows for them.

    A rewritten partition gets new file names, so one that still has its old files after the write
    was skipped and is truncated. With ``create``, missing partitions are also created empty.
    """
    folders = {partition_path(spec, values) for values in partitions}
    existing_folders = filter_existing_paths(spark, folders)
    old_files = list_files_recursive(spark, existing_folders)
    yield
    skipped_folders = {
        path.rpartition("/")[0]
        for path in old_files & list_files_recursive(spark, existing_folders)
    }
    if create:
        skipped_folders |= folders.difference(filter_existing_paths(spark, folders))
    clear_partitions(spark, spec, skipped_folders)


def clear_partitions(
    spark: SparkSession, spec: TableSpec, folders: Iterable[str]
) -> None:
    """Overwrite each of the given partition folders with an empty dataset."""
    partition_specs = map(spec.one_partition, folders)
    run_concurrently(
        spark, [partial(write_table, empty_table(spark, p), p) for p in partition_specs]
    )


def partition_path(spec: TableSpec, values: Mapping[str, str]) -> str:
    folders = (partition_folder_name(key, str(values[key])) for key in spec.key_names)
    return join_path(spec.location, *folders)


def list_partitions(spark: SparkSession, spec: TableSpec) -> list[dict[str, str]]:
    """Return the key values of every partition folder, including empty partitions."""
    values_by_folder = {spec.location: {}}
    for key in spec.key_names:
        listings = map_concurrently(partial(child_names, spark), values_by_folder)
        values_by_folder = {
            join_path(folder, name): {**values, key: unquote(name.partition("=")[2])}
            for (folder, values), names in zip(
                values_by_folder.items(), listings, strict=True
            )
            for name in names
            if name.startswith(f"{key}=")
        }
    return list(values_by_folder.values())


def convert_format(spark: SparkSession, source: TableSpec, target: TableSpec) -> None:
    """Rewrite the ``source`` table using a ``target`` spec with the same columns."""
    if not exists(spark, source.location):
        raise FileNotFoundError(
            f"{source.name}: nothing to convert at {source.location}"
        )
    source_path, target_path = (
        qualify_path(spark, spec.location) + "/" for spec in (source, target)
    )
    if source_path.startswith(target_path):
        raise ValueError(f"{source.name}: the copy would overwrite its own source")
    write_table(
        read_table(spark, source),
        target,
        clustered=source.key_names == target.key_names,
    )


def write_bucketed(df: DataFrame, spec: TableSpec, database: str) -> DataFrame:
    """Write a hash-bucketed table and register it in the catalog to enable shuffle-free joins.

    Rows are rebalanced by bucket, and large buckets are split across several tasks. The file count
    therefore scales with the data size, and a skewed key does not create a straggler task.
    """
    if not spec.bucket_columns or not spec.num_buckets:
        raise ValueError(f"{spec.name}: bucket columns and a bucket count are needed")
    table_name = quote(database, spec.name)
    bucket_id = pmod(F.hash(*map(quote, spec.bucket_columns)), lit(spec.num_buckets))
    rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
        "rebalance", *spec.key_names, "_bucket"
    )
    checked_df = _add_partition_key_check(rebalanced_df, spec, spec.columns)
    writer = _build_writer(checked_df, spec).bucketBy(
        spec.num_buckets, *spec.bucket_columns
    )
    location = qualify_path(df.sparkSession, spec.location)
    writer.saveAsTable(table_name, path=location, partitionOverwriteMode="static")
    return df.sparkSession.table(table_name)


def read_with_bucket_id(
    spark: SparkSession, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a bucketed table, plus the bucket ID parsed from each row's file name.

    This is a plain file scan, so parallelism depends on file size rather than the bucket count.
    """
    bucket_id_pattern = literal(r"_(\d+)\.c\d+")
    bucket_id_sql = f"CAST(regexp_extract(_metadata.file_name, {bucket_id_pattern}, 1) AS int) AS bucket_no"
    return read_files(spark, spec, [spec.location]).selectExpr(
        *map(quote, columns), bucket_id_sql
    )


def _build_writer(df: DataFrame, spec: TableSpec) -> DataFrameWriter:
    writer = df.write.format(DATA_SOURCES[spec.storage_format]).mode("overwrite")
    if spec.partition_keys:
        writer = writer.partitionBy(*spec.key_names).option(
            "partitionOverwriteMode", "dynamic"
        )
    if spec.compression:
        writer = writer.option(
            "compression", spec.compression.replace("none", "uncompressed")
        )
    return writer


def _add_partition_key_check(
    df: DataFrame, spec: TableSpec, columns: Sequence[Column]
) -> DataFrame:
    """Select the columns and partition keys to write, failing before commit on a null or empty key.

    The check is embedded in the first data column. As a filter it could be pushed down to rows
    that are never written, and on the key columns it would hide their sort order from the writer.
    """
    first_column, *other_columns = (quote(column.name) for column in columns)
    keys = [quote(key) for key in spec.key_names]
    keys_not_empty = (
        " AND ".join(f"CAST({key} AS string) <> ''" for key in keys) or "true"
    )
    message = literal(f"{spec.name}: a partition value is null or empty")
    checked_column = f"IF({keys_not_empty}, {first_column}, raise_error({message})) AS {first_column}"
    return df.selectExpr(checked_column, *other_columns, *keys)
