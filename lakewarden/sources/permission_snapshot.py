"""Read and write the audit snapshot of all permission records as JSON Lines.

Field names are UpperCamelCase, each resource includes only its non-null resource type, and
"all columns" is encoded as an empty ``ColumnWildcard`` object.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct, to_json, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lakewarden.functions.sql import literal, evaluate_once
from lakewarden.schemas import RESOURCE
from lakewarden.sources.tables import replacing_partitions, write_lines
from lakewarden.sources.text import LINE, scan_lines
from lakewarden.spec import Column, TableSpec
from lakewarden.storage import exists

# Stored as a single partition so the old snapshot stays readable until the new one is written.
_SNAPSHOT_SPEC = TableSpec("permission_snapshot", (LINE,), (Column("snapshot"),))


def export_permissions(records_df: DataFrame, folder: str) -> None:
    """Overwrite the snapshot in ``folder/snapshot=current`` with the given permission records."""
    column_names = col("Resource.TableWithColumns.ColumnNames")
    has_column_names = coalesce(size(column_names) > 0, lit(False))
    resource = (
        col("Resource")
        .withField("TableWithColumns.ColumnNames", when(has_column_names, column_names))
        .withField("TableWithColumns.ColumnWildcard", when(~has_column_names, struct()))
    )
    renamed_df = records_df.select(
        struct(col("principal").alias("DataLakePrincipalIdentifier")).alias(
            "Principal"
        ),
        col("resource")
        .cast(_camel_case_schema(DataType.fromDDL(RESOURCE)))
        .alias("Resource"),
        col("permissions").alias("Permissions"),
        col("permissions_with_grant").alias("PermissionsWithGrantOption"),
    ).withColumn("Resource", resource)
    json_line = to_json(struct("*"), {"ignoreNullFields": "true"})
    lines_df = renamed_df.select(
        json_line.alias("line"), lit("current").alias("snapshot")
    )
    spec = _SNAPSHOT_SPEC.at(folder)
    with replacing_partitions(
        records_df.sparkSession, spec, [{"snapshot": "current"}], create=True
    ):
        write_lines(lines_df, spec)


def read_permission_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's permission records, each with its raw ``json_line``."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no permission snapshot in {folder}")
    lines_df = scan_lines(spark, _SNAPSHOT_SPEC.at(folder)).withColumnRenamed(
        "line", "json_line"
    )
    schema = f"""Principal struct<DataLakePrincipalIdentifier: string>,
        Resource {_camel_case_schema(DataType.fromDDL(RESOURCE)).simpleString()},
        Permissions array<string>, PermissionsWithGrantOption array<string>"""
    record_expr = evaluate_once(f"from_json(json_line, {literal(schema)})")
    return lines_df.selectExpr("json_line", f"{record_expr} AS record").selectExpr(
        "record.Principal.DataLakePrincipalIdentifier AS principal",
        f"CAST(record.Resource AS {RESOURCE}) AS resource",
        "record.Permissions AS permissions",
        "record.PermissionsWithGrantOption AS permissions_with_grant",
        "json_line",
    )


def _camel_case_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_camel_case_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(_camel_case(f.name), _camel_case_schema(f.dataType))
                for f in data_type
            ]
        )
    return data_type


def _camel_case(name: str) -> str:
    return "".join(
        "LF" if word == "lf" else word.capitalize() for word in name.split("_")
    )
