"""Read and write SequenceFile and RCFile tables through Spark's bundled Hive support."""

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.sql import literal, quote
from lakewarden.session import session_settings
from lakewarden.spec import TableSpec, columns_to_ddl
from lakewarden.storage import qualify_path, new_scratch_path

# Binary SerDes, which preserve nulls, empty strings and delimiters without escaping.
CONTAINER_SERDES = {
    "sequencefile": "org.apache.hadoop.hive.serde2.lazybinary.LazyBinarySerDe",
    "rcfile": "org.apache.hadoop.hive.serde2.columnar.LazyBinaryColumnarSerDe",
}
# Hadoop codec class for each compression name that a table definition may declare.
CODEC_CLASSES = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "zlib": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}


def read_container(
    spark: SparkSession, spec: TableSpec, where: str, columns: Sequence[str]
) -> DataFrame:
    """Read a table, filtering and projecting here since later steps may not be pushed down."""
    hive_spark = hive_session(spark)
    # The table definition must outlive the returned DataFrame, so all reads of a table share one.
    table_signature = (
        qualify_path(spark, spec.location),
        spec.schema,
        spec.key_names,
        build_storage_clause(spec),
    )
    table_name = _define_table(
        hive_spark, spec, uuid.uuid5(uuid.NAMESPACE_URL, repr(table_signature))
    )
    if spec.partition_keys:
        hive_spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
    return _transfer_to_session(
        hive_spark.table(table_name).filter(where).selectExpr(*columns), spark
    )


def write_container(df: DataFrame, spec: TableSpec) -> None:
    """Overwrite the table or, if it is partitioned, only the partitions present in ``df``."""
    hive_spark = hive_session(df.sparkSession)
    with session_settings(
        hive_spark,
        {
            "hive.exec.dynamic.partition.mode": "nonstrict",
            **_compression_settings(spec),
        },
    ):
        table_name = _define_table(hive_spark, spec, uuid.uuid4())
        try:
            _transfer_to_session(df, hive_spark).write.insertInto(
                table_name, overwrite=True
            )
        finally:
            hive_spark.sql(f"DROP TABLE {table_name}")


def build_storage_clause(spec: TableSpec) -> str:
    """Build the ``ROW FORMAT SERDE ... STORED AS`` clause of a ``CREATE TABLE`` statement."""
    serde = literal(spec.serde or CONTAINER_SERDES[spec.storage_format])
    properties = ", ".join(
        f"{literal(k)} = {literal(v)}" for k, v in spec.serde_properties.items()
    )
    properties_clause = f" WITH SERDEPROPERTIES ({properties})" if properties else ""
    return (
        f"ROW FORMAT SERDE {serde}{properties_clause} STORED AS {spec.storage_format}"
    )


def _compression_settings(spec: TableSpec) -> dict[str, str]:
    if spec.compression in (None, "none", "uncompressed"):
        return {"hive.exec.compress.output": "false"}
    if spec.compression not in CODEC_CLASSES:
        raise ValueError(f"{spec.name}: unknown codec {spec.compression!r}")
    return {
        "hive.exec.compress.output": "true",
        "mapreduce.output.fileoutputformat.compress.codec": CODEC_CLASSES[
            spec.compression
        ],
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    }


def _define_table(
    hive_spark: SparkSession, spec: TableSpec, table_id: uuid.UUID
) -> str:
    table_name = quote("default", f"container_{table_id.hex}")
    partition_clause = (
        f"PARTITIONED BY ({columns_to_ddl(spec.partition_keys)})"
        if spec.partition_keys
        else ""
    )
    hive_spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {table_name} ({columns_to_ddl(spec.columns)}) {partition_clause}"
        f" {build_storage_clause(spec)} LOCATION {literal(qualify_path(hive_spark, spec.location))}"
    )
    return table_name


@cache
def hive_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it has Hive support, else a Hive session on the same SparkContext.

    The second session only holds temporary external table definitions, so it uses an in-memory
    metastore on the driver. Executors never need to access it.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        return spark
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    settings = {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": new_scratch_path(spark, "containers"),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        "hive.exec.scratchdir": new_scratch_path(spark, "containers"),
        "javax.jdo.option.ConnectionURL": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    }
    jvm_session = jvm.org.apache.spark.sql.classic.SparkSession(
        spark._jsc.sc(), settings
    )
    return SparkSession(spark.sparkContext, jvm_session)


def _transfer_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session without moving its rows out of the executor JVMs."""
    if df.sparkSession is target_session:
        return df
    jdf = target_session._jsparkSession.createDataFrame(
        df._jdf.javaRDD(), df._jdf.schema()
    )
    return DataFrame(jdf, target_session)
