"""List, stream and read files in the landing zone, the directory that senders upload to.

A landed file is either a single file or, if too large for one writer, a multipart upload: a
``file_name=<name>`` directory of part files. Parts contain whole lines and are numbered in order.
Both kinds must be complete when moved into the zone. The modification time is the arrival time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakewarden.frames import create_local_df, union_all
from lakewarden.functions.sql import literal, percent_decode
from lakewarden.sources.text import LINE, decode_lines, scan_lines
from lakewarden.spec import Column, TableSpec
from lakewarden.storage import (
    HIDDEN_PREFIXES,
    FileEntry,
    join_path,
    list_folder,
    escape_glob,
)

PARTS_PREFIX = "file_name="
LANDED_FILE_SCHEMA = "file_name string, arrived_at timestamp, entry string"
PLAIN_TEXT_SPEC = TableSpec("landed", (LINE,))
# Temporary suffix that Hadoop tools give a file while its upload is in progress.
IN_TRANSIT_SUFFIXES = ("._COPYING_",)
# By default, a file stream ignores files over a week older than the newest file it has seen.
NO_AGE_LIMIT = "365000d"


def list_landing(
    spark: SparkSession,
    folder: str,
    in_transit_suffixes: Sequence[str] = IN_TRANSIT_SUFFIXES,
) -> DataFrame:
    """Return one row per landed file with its ``file_name``, ``arrived_at`` and ``entry`` name.

    Names ending in one of ``in_transit_suffixes`` are still uploading and are excluded. ``unseen``
    flags files that produce no row in a stream because they are empty or hidden from Spark readers.
    """
    file_records = (
        {
            "file_name": _parse_file_name(entry.name),
            "arrived_at": 1000 * entry.modified_ms,
            "entry": entry.name,
            "in_parts": entry.is_folder,
            "unseen": entry.is_empty_file or is_hidden(entry.name),
        }
        for entry in list_landed_entries(spark, folder)
        if not entry.name.endswith(tuple(in_transit_suffixes))
    )
    return create_local_df(
        spark, file_records, f"{LANDED_FILE_SCHEMA}, in_parts boolean, unseen boolean"
    )


def list_landed_entries(
    spark: SparkSession, folder: str, suffix: str = ""
) -> list[FileEntry]:
    """List the entries of single and multipart files whose file names end with ``suffix``."""
    return [
        entry
        for entry in list_folder(spark, folder)
        if entry.name.startswith(PARTS_PREFIX) or not entry.is_folder
        if _parse_file_name(entry.name).endswith(suffix)
    ]


def is_hidden(entry: str) -> bool:
    """Return whether Spark readers skip this entry name, even when it is requested explicitly."""
    return entry.startswith(HIDDEN_PREFIXES) or entry.endswith(IN_TRANSIT_SUFFIXES)


def entry_sql(path: str) -> str:
    """Build SQL for the entry name of ``path``: its multipart directory, or else its base name."""
    parent = f"split_part({path}, '/', -2)"
    basename = f"split_part({path}, '/', -1)"
    return f"IF(startswith({parent}, {literal(PARTS_PREFIX)}), {parent}, {basename})"


def file_name_sql(entry: str) -> str:
    """Build SQL that extracts the file name from an entry name."""
    multipart_name = percent_decode(f"substr({entry}, {len(PARTS_PREFIX) + 1})")
    return (
        f"IF(startswith({entry}, {literal(PARTS_PREFIX)}), {multipart_name}, {entry})"
    )


def watch_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``entry`` name of each newly landed file without reading its content.

    A zero-byte file triggers a micro-batch but produces no row; use `list_landing` to find it.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_AGE_LIMIT)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(escape_glob(str(folder)))
    return files_df.selectExpr(f"{entry_sql('path')} AS entry")


def read_landed_lines(
    spark: SparkSession,
    folder: str,
    entries: Iterable[str],
    spec: TableSpec = PLAIN_TEXT_SPEC,
    marked: Sequence[str] = (),
) -> DataFrame:
    """Read the given entries as ``line`` and ``file_name`` rows, skipping any header lines."""
    single_paths = []
    multipart_paths = []
    line_dfs = []
    for entry in entries:
        (multipart_paths if entry.startswith(PARTS_PREFIX) else single_paths).append(
            join_path(folder, entry)
        )
    if multipart_paths:
        multipart_spec = replace(spec.at(folder), partition_keys=(Column("file_name"),))
        multipart_df = scan_lines(
            spark,
            multipart_spec,
            folders=multipart_paths,
            file_column="file_name",
            marked=marked,
        )
        line_dfs.append(multipart_df)
    if single_paths or not multipart_paths:
        file_name_col = expr(percent_decode("substring_index(file_path, '/', -1)"))
        single_df = scan_lines(
            spark, spec.one_partition(folder), folders=single_paths, marked=marked
        )
        line_dfs.append(single_df.withColumn("file_name", file_name_col))
    return union_all(line_dfs).select("line", "file_name")


def scan_landed_files(
    spark: SparkSession, folder: str, suffix: str, spec: TableSpec
) -> DataFrame:
    """Parse landed files ending in ``suffix`` using ``spec``, keeping each row's ``file_name``."""
    entry_names = (entry.name for entry in list_landed_entries(spark, folder, suffix))
    visible_entries = [name for name in entry_names if not is_hidden(name)]
    return decode_lines(read_landed_lines(spark, folder, visible_entries, spec), spec)


def _parse_file_name(entry: str) -> str:
    return (
        unquote(entry.removeprefix(PARTS_PREFIX))
        if entry.startswith(PARTS_PREFIX)
        else entry
    )
