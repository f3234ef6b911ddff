"""Clear the landing zone by moving processed files to the archive or the unrouted folder.

Files are moved by renaming, so their contents stay exactly as received. The zones must therefore
be on the same file system as the landing folder.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lakewarden.frames import iter_control_rows, iter_chunks, create_local_df, union_all
from lakewarden.functions.sql import literal, percent_decode
from lakewarden.operators.deliveries import route_files
from lakewarden.operators.loading import Zones, route_to_raw
from lakewarden.sources.landing import entry_sql, file_name_sql
from lakewarden.sources.tables import partition_path
from lakewarden.sources.text import compute_file_stats
from lakewarden.storage import (
    filter_existing_paths,
    exists,
    list_files_recursive,
    join_path,
    move,
    partition_folder_name,
    map_concurrently,
)

ARCHIVE, REPLACED = "archive", "replaced"

_SIZE_COLUMNS = ("line_count", "character_count")


def route_and_archive(files: DataFrame, landing: str, zones: Zones) -> None:
    """Route any new ``files`` to the raw zone, then move all of them out of the landing zone.

    Deliveries, current or superseded, are moved to their partition under ``archive``. If a file
    name is redelivered, the earlier file is moved to ``replaced``. Files are moved only after
    routing, so a rerun completes a run that was interrupted before the move.
    """
    spark = files.sparkSession
    route_to_raw(files, landing, zones, copy_strays=False)
    for chunk in iter_chunks(iter_control_rows(route_files(files, zones.feeds))):
        map_concurrently(partial(_move_from_landing, spark, landing, zones), chunk)


def locate_files(spark: SparkSession, landing: str, zones: Zones) -> DataFrame:
    """Return the location and size of every file in the landing, archive and unrouted folders.

    Reads the file contents, so the result can be used to verify that the moves lost no data.
    """
    roots = {
        "landing": landing,
        ARCHIVE: zones.path(ARCHIVE),
        "unrouted": zones.unrouted.location,
    }
    sizes_df = union_all(
        _scan_file_sizes(spark, str(root)).withColumn("place", lit(zone))
        for zone, root in roots.items()
    )
    partition_regex = literal(f".*/({'/'.join(f'{key}=[^/]*' for key in zones.keys)})/")
    folder_expr = f"IF(place = '{ARCHIVE}', regexp_extract(path, {partition_regex}), NULL) AS folder"
    return (
        sizes_df.selectExpr(
            "*", f"{file_name_sql(entry_sql('path'))} AS file_name", folder_expr
        )
        .groupBy("file_name", "place", "folder")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in _SIZE_COLUMNS)
        )
    )


def _move_from_landing(
    spark: SparkSession, landing: str, zones: Zones, file: dict
) -> None:
    if file["feed"]:
        partition_dirs = (partition_folder_name(key, file[key]) for key in zones.keys)
        target = replace_path = zones.path(ARCHIVE, *partition_dirs, file["entry"])
    else:
        replace_path = partition_path(zones.unrouted, file)
        target = (
            replace_path if file["in_parts"] else zones.unrouted_file(file["file_name"])
        )
    if exists(spark, replace_path):
        move(
            spark,
            replace_path,
            zones.path(REPLACED, uuid.uuid4().hex, replace_path.rpartition("/")[2]),
        )
    move(spark, join_path(landing, file["entry"]), target)


def _scan_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Return a ``path`` row for every file, plus a second row with sizes for non-empty files."""
    paths = list_files_recursive(spark, filter_existing_paths(spark, [root]))
    schema = "path string, line_count bigint, character_count bigint"
    listing_df = create_local_df(spark, ({"path": path} for path in paths), schema)
    if not paths:
        return listing_df
    path_expr = f"{percent_decode('file_path')} AS path"
    return listing_df.unionByName(
        compute_file_stats(spark, [root]).selectExpr(path_expr, *_SIZE_COLUMNS)
    )
