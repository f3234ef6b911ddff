"""Represent table definitions as DataFrame rows so they can be compared in bulk."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lakewarden.frames import create_local_df
from lakewarden.functions.sql import array_or_empty
from lakewarden.schemas import DECLARED_TABLES
from lakewarden.spec import TableSpec

TABLE = ["db_name", "table_name"]
VIEW_TYPE = "VIRTUAL_VIEW"
EXTERNAL_TYPE = "EXTERNAL_TABLE"

COLUMN_NAMES_SQL = f"array_union({array_or_empty('column_defs.name')}, {array_or_empty('partition_keys.name')})"


def specs_to_df(
    spark: SparkSession, specs: Iterable[TableSpec], database: str
) -> DataFrame:
    """Convert table specs to a DataFrame with the ``declared_tables`` schema."""
    return create_local_df(
        spark, (spec_to_row(spec, database) for spec in specs), DECLARED_TABLES
    )


def spec_to_row(spec: TableSpec, database: str) -> dict:
    row_format = (
        "serde" if spec.serde else "delimited" if spec.serde_properties else None
    )
    return {
        "db_name": database,
        "table_name": spec.name,
        "table_comment": spec.comment,
        "column_defs": [asdict(column) for column in spec.columns],
        "partition_keys": [asdict(key) for key in spec.partition_keys],
        "bucket_columns": list(spec.bucket_columns),
        "num_buckets": spec.num_buckets,
        "row_format": row_format,
        "serde": spec.serde,
        "serde_properties": _to_property_entries(spec.serde_properties),
        "stored_as": spec.stored_as,
        "location": spec.location,
        "properties": _to_property_entries(spec.properties),
    }


def get_table_columns(catalog: DataFrame) -> DataFrame:
    """Return each catalog object with its distinct ``columns``, including partition keys."""
    return catalog.selectExpr(*TABLE, f"{COLUMN_NAMES_SQL} AS columns")


def _to_property_entries(properties: Mapping[str, str]) -> list[dict]:
    return [{"key": key, "value": value} for key, value in properties.items()]
