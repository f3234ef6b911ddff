"""Path and listing utilities for any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import chain
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lakewarden.session import limit_listing_parallelism

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
HIDDEN_PREFIXES = ("_", ".")
MAX_CONCURRENT_CALLS = 16

T = TypeVar("T")

# Characters that Spark percent-encodes in key=value partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class FileEntry(NamedTuple):
    """Metadata for a file or folder in a listing."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int

    @property
    def is_empty_file(self) -> bool:
        return not self.is_folder and self.size == 0


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def partition_folder_name(key: str, value: str) -> str:
    """Return the escaped ``key=value`` folder name that Spark uses for a partition value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", value
    )
    return f"{key}={escaped}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def map_concurrently(func: Callable[..., T], items: Iterable) -> list[T]:
    """Apply ``func`` to each item in a thread pool so that storage round trips overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def filter_existing_paths(spark: SparkSession, paths: Collection[str]) -> list[str]:
    """Return the paths that exist, sorted.

    Sibling paths are checked with a single listing of their parent folder. Parent folders are
    checked recursively in the same way, which avoids requests for paths under a missing folder.
    """
    paths_by_folder = defaultdict(dict)
    for path in paths:
        folder, _, name = path.rstrip("/").rpartition("/")
        paths_by_folder[folder][path] = name

    def find_existing_children(folder: str) -> list[str]:
        siblings = paths_by_folder[folder]
        if len(siblings) == 1 or not _is_listable(folder):
            return [path for path in siblings if exists(spark, path)]
        existing_names = set(child_names(spark, folder))
        return [path for path, name in siblings.items() if name in existing_names]

    folders = list(paths_by_folder)
    if 1 < len(folders) and all(map(_is_listable, folders)):
        folders = filter_existing_paths(spark, folders)
    return sorted(
        chain.from_iterable(map_concurrently(find_existing_children, folders))
    )


def list_files_recursive(spark: SparkSession, folders: Collection[str]) -> set[str]:
    """List the files visible to readers using Spark's distributed listing. Folders must exist."""
    if not folders:
        return set()
    reader = spark.read.option("recursiveFileLookup", "true")
    with limit_listing_parallelism(spark):
        df = reader.text([escape_glob(folder) for folder in folders])
    return set(map(unquote, df.inputFiles()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_target = get_file_system(spark, target)
    fs.mkdirs(hadoop_target.getParent())
    _, hadoop_source = get_file_system(spark, source)
    if fs.exists(hadoop_target) or not fs.rename(hadoop_source, hadoop_target):
        raise OSError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file through the driver. Use only for files that Spark tasks cannot open."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy_args = (*get_file_system(spark, source), *get_file_system(spark, target))
    copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if the path does not already exist."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [
        FileEntry(
            status.getPath().getName(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.listStatus(hadoop_path)
    ]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Like `list_folder`, but return only the names."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_visible_child(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the first non-hidden child, if any, without listing the whole folder."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        name = children.next().getPath().getName()
        if not name.startswith(HIDDEN_PREFIXES):
            return join_path(folder, name)
    return None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the folder shared by all executors."""
    return join_path(_get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def _is_listable(folder: str) -> bool:
    """Return whether a parent path names a folder, rather than being empty or a bare URI scheme."""
    return bool(folder.strip("/")) and not folder.rstrip("/").endswith(":")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lakewarden-")
