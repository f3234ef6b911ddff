"""Deploy databases, external tables, partitions and views to the live Spark catalog.

This module only creates and drops catalog metadata. Data files are never modified.

No Spark table format reads delimited text with full fidelity, so a text table is deployed as a
table of raw lines, ``<name>__lines``, plus a view ``<name>`` that parses them into columns.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from lakewarden.frames import create_local_df
from lakewarden.functions.delimited import decode_columns
from lakewarden.functions.sql import literal, percent_decode, quote
from lakewarden.operators.definitions import specs_to_df
from lakewarden.operators.drift import to_catalog_rows, classify_table_drift
from lakewarden.sources.containers import build_storage_clause
from lakewarden.sources.tables import DATA_SOURCES, with_stored_types
from lakewarden.sources.text import (
    LINE,
    SPLIT_METADATA_COLUMNS,
    skip_header_sql,
    split_fields_sql,
    data_row_predicate,
)
from lakewarden.spec import INPUT_FORMAT_CLASSES, Column, TableSpec
from lakewarden.storage import find_visible_child, make_folder, qualify_path

ENVIRONMENTS = ("dev", "qa", "uat", "prod")
DATABASE_PLACEHOLDER = "%%DATABASE%%"
LINES_SUFFIX = "__lines"
# Table property that stores the row format metadata Spark's catalog cannot represent.
ROW_FORMAT_PROPERTY = "lakewarden.row_format"

# Numeric widening order: each type can read values stored as any earlier type in its chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))
_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")


def validate_environment(env: str) -> None:
    if env not in ENVIRONMENTS:
        raise ValueError(
            f"unknown environment {env!r}; use one of {', '.join(ENVIRONMENTS)}"
        )


def database_name(name: str, env: str | None = None) -> str:
    """Return the database name with its environment suffix, such as ``enroll_dev``."""
    if env is None:
        return name
    validate_environment(env)
    return f"{name}_{env}"


def create_database(
    spark: SparkSession, name: str, env: str | None = None, location: str | None = None
) -> str:
    """Create the environment's database if it does not exist, and return its name."""
    database = database_name(name, env)
    location_clause = (
        f" LOCATION {literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location_clause}")
    return database


def create_external_table(spark: SparkSession, spec: TableSpec, database: str) -> str:
    """Create the external table if missing and return its name. Partitions are not loaded."""
    physical_table = quote(database, _physical_table_name(spec))
    name = quote(database, spec.name)
    ddl = _create_table_ddl(_with_absolute_location(spark, spec), physical_table)
    if spec.partition_keys:
        make_folder(spark, spec.location)
    spark.sql(ddl)
    if spec.is_text:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS {_decoding_query(spec, physical_table)}"
        )
    return name


def register_table(spark: SparkSession, spec: TableSpec, database: str) -> str:
    """Register ``spec`` in the catalog, load its partitions and return the table name.

    This is idempotent: an existing definition is left unchanged.
    """
    name = create_external_table(spark, spec, database)
    physical_table = quote(database, _physical_table_name(spec))
    if spec.partition_keys:
        spark.catalog.recoverPartitions(physical_table)
    spark.catalog.refreshTable(physical_table)
    return name


def register_or_replace_table(
    spark: SparkSession, spec: TableSpec, database: str
) -> str:
    """Call `register_table`, first dropping any same-named external table at another location."""
    live_spec = describe_table(spark, database, spec.name)
    if (
        live_spec
        and live_spec.location != _with_absolute_location(spark, spec).location
    ):
        _drop_definition(spark, database, spec.name)
    return register_table(spark, spec, database)


def recover_partitions(
    spark: SparkSession, spec: TableSpec, database: str
) -> DataFrame:
    """Register ``key=value`` directories missing from the catalog and return their key values."""
    existing_partitions = list_partitions(spark, spec, database)
    spark.catalog.recoverPartitions(quote(database, _physical_table_name(spec)))
    return list_partitions(spark, spec, database).join(
        existing_partitions, spec.key_names, "left_anti"
    )


def list_partitions(spark: SparkSession, spec: TableSpec, database: str) -> DataFrame:
    """Return a snapshot of the catalog's partitions for the table, with key values as strings."""
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {quote(database, _physical_table_name(spec))}"
    )
    segments = (
        f"split_part(`partition`, '/', {i + 1})" for i in range(len(spec.key_names))
    )
    values = (percent_decode(f"split_part({segment}, '=', 2)") for segment in segments)
    return partitions_df.selectExpr(*values).toDF(*spec.key_names)


def redeploy_tables(
    spark: SparkSession, specs: Sequence[TableSpec], database: str
) -> DataFrame:
    """Reconcile live tables with their specs and return each table's ``action`` and ``aspect``.

    A drifted table is dropped and recreated over the same files. If a run is interrupted between
    the two steps, the next run finds the table missing and creates it. Managed tables are rejected
    before any change is made, because dropping one would delete its data. Specs that are
    incompatible with the table's existing files are also rejected up front.
    """
    target_specs = {spec.name: _with_absolute_location(spark, spec) for spec in specs}
    live_specs = {
        name: spec
        for name in target_specs
        if (spec := describe_table(spark, database, name))
    }
    drift_df = classify_table_drift(
        specs_to_df(spark, target_specs.values(), database),
        to_catalog_rows(specs_to_df(spark, live_specs.values(), database)),
    )
    plan = [row.asDict() for row in drift_df.collect()]
    drifted_tables = {
        step["table_name"] for step in plan if step["action"] == "recreate"
    }
    for name in drifted_tables:
        _dry_run_create_table(spark, target_specs[name], database)
        _check_schema_compatibility(spark, live_specs[name], target_specs[name])
    for name, spec in target_specs.items():
        if name in drifted_tables:
            _drop_definition(spark, database, name)
        register_table(spark, spec, database)
    return create_local_df(
        spark, plan, "table_name string, action string, aspect string"
    )


def describe_table(spark: SparkSession, database: str, name: str) -> TableSpec | None:
    """Read an external table's spec from the catalog, or return None if it does not exist."""
    candidates = (quote(database, name + LINES_SUFFIX), quote(database, name))
    physical_table = next(filter(spark.catalog.tableExists, candidates), None)
    if physical_table is None:
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {physical_table} AS JSON").collect()[0][0]
    )
    if metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{physical_table} is not an external table but of type {metadata['type']}"
        )
    # Only plain DESCRIBE keeps varchar lengths. Its column list ends at the first section header.
    describe_rows = spark.sql(f"DESCRIBE TABLE {physical_table}").collect()
    columns = [
        Column(*row) for row in takewhile(lambda row: row.data_type, describe_rows)
    ]
    partition_cols = metadata.get("partition_columns", [])
    properties = dict(metadata.get("table_properties", {}))
    row_format = json.loads(properties.pop(ROW_FORMAT_PROPERTY, "{}"))
    fields = tuple(Column(**field) for field in row_format.get("fields", []))
    return TableSpec(
        name=name,
        columns=fields
        or tuple(column for column in columns if column.name not in partition_cols),
        partition_keys=tuple(
            column for column in columns if column.name in partition_cols
        ),
        location=qualify_path(spark, metadata["location"]),
        stored_as=_format_name(metadata),
        comment=metadata.get("comment"),
        bucket_columns=tuple(metadata.get("bucket_columns", [])),
        num_buckets=metadata.get("num_buckets"),
        serde=row_format.get("serde"),
        serde_properties=row_format.get("serde_properties", {}),
        properties=properties,
    )


def publish_view(spark: SparkSession, name: str, query: str, database: str) -> str:
    """Create or replace a view, substituting ``%%DATABASE%%``, and return its qualified name."""
    view = quote(database, name)
    rendered_query = query.replace(DATABASE_PLACEHOLDER, quote(database))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rendered_query}")
    return view


def query_database(spark: SparkSession, query: str, database: str) -> DataFrame:
    """Run a query, resolving unqualified table names and ``%%DATABASE%%`` to ``database``."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote(database))
    try:
        return spark.sql(query.replace(DATABASE_PLACEHOLDER, quote(database)))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _physical_table_name(spec: TableSpec) -> str:
    return spec.name + LINES_SUFFIX if spec.is_text else spec.name


def _format_name(metadata: Mapping) -> str:
    format_names = {
        source: name
        for mapping in (DATA_SOURCES, INPUT_FORMAT_CLASSES)
        for name, source in mapping.items()
    }
    provider = metadata["provider"]
    return format_names.get(
        metadata["input_format"] if provider == "hive" else provider, provider
    )


def _with_absolute_location(spark: SparkSession, spec: TableSpec) -> TableSpec:
    """Qualify the spec's location, as the catalog resolves relative paths against the database."""
    if not spec.location:
        raise ValueError(f"{spec.name}: an external table needs a location")
    return spec.at(qualify_path(spark, spec.location))


def _check_schema_compatibility(
    spark: SparkSession, live_spec: TableSpec, target_spec: TableSpec
) -> None:
    """Raise if a format or column type change is incompatible with the table's existing files."""
    stored_types = {
        column.name.lower(): column.value_type for column in live_spec.columns
    }
    conflicts = [
        f"{column.name} from {stored_type} to {column.value_type}"
        for column in target_spec.columns
        if (stored_type := stored_types.get(column.name.lower()))
        and not _is_type_compatible(
            stored_type, column.value_type, target_spec.storage_format
        )
    ]
    if live_spec.stored_as != target_spec.storage_format:
        conflicts.append(
            f"its format from {live_spec.stored_as} to {target_spec.storage_format}"
        )
    if (
        conflicts
        and live_spec.location == target_spec.location
        and find_visible_child(spark, live_spec.location)
    ):
        raise ValueError(
            f"{live_spec.name}: convert its files before changing {', '.join(conflicts)}"
        )


def _is_type_compatible(
    stored_type: str, target_type: str, storage_format: str
) -> bool:
    """Return whether ``stored_type`` can be read as ``target_type``. Text is cast on read."""
    if stored_type == target_type or storage_format == "textfile":
        return True
    if storage_format not in DATA_SOURCES:
        return False
    if (old := _DECIMAL_TYPE_PATTERN.fullmatch(stored_type)) and (
        new := _DECIMAL_TYPE_PATTERN.fullmatch(target_type)
    ):
        return int(new[1]) - int(old[1]) >= int(new[2]) - int(old[2]) >= 0
    return any(
        stored_type in chain and target_type in chain[chain.index(stored_type) :]
        for chain in _TYPE_WIDENING_CHAINS
    )


def _dry_run_create_table(spark: SparkSession, spec: TableSpec, database: str) -> None:
    """Create the table under a temporary name to catch errors before dropping the live table."""
    temp_spec = replace(spec, name=f"{spec.name}_{uuid.uuid4().hex}")
    try:
        create_external_table(spark, temp_spec, database)
    finally:
        _drop_definition(spark, database, temp_spec.name)


def _drop_definition(spark: SparkSession, database: str, name: str) -> None:
    table = quote(database, name)
    lines_table = quote(database, name + LINES_SUFFIX)
    if spark.catalog.tableExists(lines_table):
        spark.sql(f"DROP VIEW IF EXISTS {table}")
        table = lines_table
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def _create_table_ddl(spec: TableSpec, name: str) -> str:
    row_format = {"serde": spec.serde, "serde_properties": dict(spec.serde_properties)}
    options = {"compression": spec.compression}
    physical_spec = with_stored_types(spec)
    if spec.is_text:
        physical_spec, options["lineSep"] = (
            replace(spec, columns=(LINE,)),
            spec.delimiters.line,
        )
    if physical_spec.columns != spec.columns:
        row_format["fields"] = [asdict(column) for column in spec.columns]
    columns = ", ".join(map(_column_definition, physical_spec.all_columns))
    clauses = [f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns})"]
    if spec.storage_format in DATA_SOURCES:
        clauses += [
            f"USING {DATA_SOURCES[spec.storage_format]}",
            _properties_clause("OPTIONS", options),
        ]
    else:
        clauses.append(build_storage_clause(spec))
    if spec.partition_keys:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quote, spec.key_names))})")
    if spec.bucket_columns:
        bucket_cols = ", ".join(map(quote, spec.bucket_columns))
        clauses.append(f"CLUSTERED BY ({bucket_cols}) INTO {spec.num_buckets} BUCKETS")
    if spec.comment is not None:
        clauses.append(f"COMMENT {literal(spec.comment)}")
    properties = {**spec.properties, ROW_FORMAT_PROPERTY: json.dumps(row_format)}
    clauses += [
        f"LOCATION {literal(spec.location)}",
        _properties_clause("TBLPROPERTIES", properties),
    ]
    return "\n".join(clauses)


def _column_definition(column: Column) -> str:
    comment = "" if column.comment is None else f" COMMENT {literal(column.comment)}"
    return f"{quote(column.name)} {column.type}{comment}"


def _properties_clause(keyword: str, properties: Mapping[str, str | None]) -> str:
    pairs = [
        f"{literal(k)} = {literal(v)}" for k, v in properties.items() if v is not None
    ]
    return f"{keyword} ({', '.join(pairs)})" if pairs else ""


def _decoding_query(spec: TableSpec, source: str) -> str:
    partition_cols = [quote(key) for key in spec.key_names]
    if spec.header_lines:
        source_with_metadata = (
            f"(SELECT *, {', '.join(SPLIT_METADATA_COLUMNS)} FROM {source})"
        )
        source = f"({skip_header_sql(source_with_metadata, spec.header_lines)})"
    split_query = f"SELECT {', '.join([split_fields_sql(spec), *partition_cols])} FROM {source} WHERE {data_row_predicate(spec)}"
    return f"SELECT {', '.join([*decode_columns('_fields', spec), *partition_cols])} FROM ({split_query})"
