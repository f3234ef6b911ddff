"""Load deliveries through the data lake zones: landing, raw text and typed Parquet.

Every step overwrites whole partitions and records its progress only afterwards, so an interrupted
step can safely be rerun.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from lakewarden.frames import (
    iter_control_rows,
    iter_chunks,
    create_local_df,
    run_concurrently,
    scoped_partition_size,
    union_all,
)
from lakewarden.functions.sql import percent_decode
from lakewarden.operators.conform import (
    validate_on_error,
    line_violations,
    parse_typed_rows,
    with_failed_columns,
    filter_valid_rows,
)
from lakewarden.operators.deliveries import partition_keys, add_delivery_status
from lakewarden.registrations import FEEDS
from lakewarden.sources.landing import (
    PLAIN_TEXT_SPEC,
    LANDED_FILE_SCHEMA,
    entry_sql,
    file_name_sql,
    is_hidden,
    read_landed_lines,
)
from lakewarden.sources.tables import (
    cluster_by_partition,
    partition_path,
    replacing_partitions,
    list_partitions,
    write_lines,
    write_table,
)
from lakewarden.sources.text import LINE, compute_file_stats, scan_lines
from lakewarden.sources.versioned import VersionedTable
from lakewarden.spec import Column, Feed, TableSpec, columns_to_ddl
from lakewarden.storage import copy_file, filter_existing_paths, join_path

Partitions = Sequence[Mapping[str, str]]


@dataclass(frozen=True)
class Zones:
    """Storage layout of the feed tables under ``root``."""

    root: str
    feeds: Sequence[Feed] = FEEDS

    @property
    def keys(self) -> list[str]:
        return partition_keys(self.feeds)

    @property
    def unrouted(self) -> TableSpec:
        """Table spec for the lines of files that match no feed, partitioned by file name."""
        return TableSpec(
            "unrouted", (LINE,), (Column("file_name"),), self.path("unrouted")
        )

    def unrouted_file(self, file_name: str) -> str:
        """Return the unrouted path for a whole plain file, using a name readers will not skip."""
        partition_dir = partition_path(self.unrouted, {"file_name": file_name})
        return join_path(
            partition_dir, "content" if is_hidden(file_name) else file_name
        )

    def raw(self, feed: Feed) -> TableSpec:
        """Return the raw table spec. It holds data lines only; headers stay in the landed files."""
        return feed.raw.without_header().at(self.path("raw", feed.raw.name))

    def typed(self, feed: Feed) -> TableSpec:
        """Return the typed table spec, named so that ``typed`` can be a job's ``data_dir``."""
        return feed.typed.at(self.path("typed", f"{feed.typed.name}.parquet"))

    def quarantine(self, feed: Feed) -> TableSpec:
        """Return the spec for rejected lines and failed columns, partitioned like the typed table."""
        columns = (LINE, Column("failed_columns", "array<string>"))
        location = self.path("quarantine", feed.typed.name)
        return TableSpec(
            feed.typed.name, columns, feed.typed.partition_keys, location, "parquet"
        )

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)


class ProcessedFileLog:
    """Append-only log of the landed files that a pipeline step has processed."""

    SCHEMA = f"{LANDED_FILE_SCHEMA}, line_count bigint"

    def __init__(self, spark: SparkSession, zones: Zones, step: str):
        self.spark = spark
        self.feeds = zones.feeds
        self.table = VersionedTable(spark, zones.path("ledgers", step))

    def files(self) -> DataFrame:
        """Return every logged file with its feed, partition keys and ``status``."""
        return add_delivery_status(self._latest(self._log()), self.feeds)

    def advance(
        self, files: DataFrame, process_chunk: Callable[[list[dict]], None]
    ) -> None:
        """Pass unprocessed ``files`` to ``process_chunk`` in chunks, logging each on success.

        A new file that is older than its partition's delivery gets the ``status`` superseded, so
        the result does not depend on the order in which files are submitted.
        """
        incoming_files = files.selectExpr(
            "file_name", "arrived_at", "false AS done", "entry"
        )
        latest_files = self._latest(
            union_all([incoming_files, self._log().withColumn("done", lit(True))])
        )
        new_files = add_delivery_status(latest_files, self.feeds).filter("NOT done")
        # Collect timestamps as epoch microseconds to avoid conversion to the local time zone.
        new_files = new_files.withColumn("arrived_at", unix_micros("arrived_at"))
        for chunk in iter_chunks(iter_control_rows(new_files)):
            process_chunk(chunk)
            self.table.append(
                create_local_df(self.spark, chunk, self.SCHEMA).coalesce(1)
            )
        if self.table.needs_compaction():
            self.table.publish(self._latest(self._log()))

    def _log(self) -> DataFrame:
        stored_dfs = (
            self.table.read(self.SCHEMA),
            self.table.read_appended(self.SCHEMA),
        )
        dfs = [df for df in stored_dfs if df is not None]
        return union_all(dfs) if dfs else create_local_df(self.spark, [], self.SCHEMA)

    @staticmethod
    def _latest(files: DataFrame) -> DataFrame:
        """Keep the latest arrival per file name, breaking ties by the greatest other columns."""
        latest = F.max(struct(*files.drop("file_name").columns)).alias("latest")
        return files.groupBy("file_name").agg(latest).select("file_name", "latest.*")


def route_to_raw(
    files: DataFrame, landing: str, zones: Zones, *, copy_strays: bool = True
) -> None:
    """Copy the data lines of newly landed files, unchanged, to their raw partitions.

    A delivery overwrites its partition, and an empty delivery clears it. Lines are copied split by
    split without a shuffle, and each file's line count is logged. Files that match no feed are
    copied to the unrouted directory; pass ``copy_strays=False`` if the caller will move them there.
    """
    spark = files.sparkSession

    def write_raw(feed: Feed, deliveries: list[dict]) -> None:
        with replacing_partitions(spark, zones.raw(feed), deliveries):
            write_lines(
                _read_delivery_lines(spark, landing, feed, deliveries), zones.raw(feed)
            )

    def write_unrouted(unrouted_files: list[dict]) -> None:
        with replacing_partitions(spark, zones.unrouted, unrouted_files, create=True):
            write_lines(
                _read_file_lines(spark, landing, unrouted_files, PLAIN_TEXT_SPEC),
                zones.unrouted,
            )

    def build_copy_tasks(new_files: list[dict]) -> list[Callable]:
        tasks = [
            partial(write_raw, *feed_group)
            for feed_group in _group_current_by_feed(new_files, zones)
        ]
        unrouted_files = [
            file
            for file in new_files
            if file["feed"] is None and not is_hidden(file["entry"])
        ]
        return (
            [*tasks, partial(write_unrouted, unrouted_files)]
            if unrouted_files and copy_strays
            else tasks
        )

    def route_chunk(new_files: list[dict]) -> None:
        collect_stats = partial(_collect_file_stats, spark, landing, zones, new_files)
        file_stats, *_ = run_concurrently(
            spark, [collect_stats, *build_copy_tasks(new_files)]
        )
        for file in new_files:
            file.update(file_stats.get(file["file_name"], {"line_count": 0}))
        run_concurrently(
            spark, build_copy_tasks([file for file in new_files if file.get("marked")])
        )

    ProcessedFileLog(spark, zones, "raw").advance(files, route_chunk)


def convert_routed(spark: SparkSession, zones: Zones, on_error: str = "null") -> None:
    """Convert the raw partitions whose delivery changed since the last conversion."""
    convert = partial(raw_to_typed, spark, zones, on_error=on_error)
    routed_files = ProcessedFileLog(spark, zones, "raw").files()
    ProcessedFileLog(spark, zones, "typed").advance(
        routed_files, partial(_run_per_feed, spark, zones, convert)
    )


def load_to_typed(
    files: DataFrame, landing: str, zones: Zones, on_error: str = "reject"
) -> None:
    """Load newly landed deliveries directly into the typed tables, without a raw copy."""
    spark = files.sparkSession

    def load_feed(feed: Feed, deliveries: list[dict]) -> None:
        read_lines = partial(_read_delivery_lines, spark, landing, feed)
        load_lines(read_lines, zones, feed, deliveries, on_error, clustered=True)

    ProcessedFileLog(spark, zones, "typed").advance(
        files, partial(_run_per_feed, spark, zones, load_feed)
    )


def raw_to_typed(
    spark: SparkSession,
    zones: Zones,
    feed: Feed,
    partitions: Partitions | None = None,
    on_error: str = "null",
) -> None:
    """Convert a raw table, or only the given partitions, to its typed table."""
    raw_spec = zones.raw(feed)

    def read_lines(selected_partitions: Partitions) -> DataFrame:
        paths = filter_existing_paths(
            spark, {partition_path(raw_spec, values) for values in selected_partitions}
        )
        return scan_lines(spark, raw_spec, folders=paths)

    if partitions is None:
        partitions = list_partitions(spark, raw_spec)
    load_lines(read_lines, zones, feed, partitions, on_error, clustered=True)


def load_deliveries(lines: DataFrame, deliveries: DataFrame, zones: Zones) -> None:
    """Overwrite typed partitions with deliveries, joined to their ``lines`` on ``file_id``."""
    spark = lines.sparkSession
    current_deliveries = deliveries.select(
        "file_id", "feed", lit("current").alias("status"), *zones.keys
    )

    def load_feed(feed: Feed, files: list[dict]) -> None:
        read_lines = partial(
            _add_partition_keys, lines, feed, by=Column("file_id", "bigint")
        )
        load_lines(read_lines, zones, feed, files)

    with scoped_partition_size(lines):
        for chunk in iter_chunks(iter_control_rows(current_deliveries)):
            _run_per_feed(spark, zones, load_feed, chunk)


def load_lines(
    read_lines: Callable[[Partitions], DataFrame],
    zones: Zones,
    feed: Feed,
    partitions: Partitions,
    on_error: str = "null",
    *,
    clustered: bool = False,
) -> None:
    """Overwrite ``partitions`` of the typed table with the lines returned by ``read_lines``.

    With ``on_error="null"`` an invalid value becomes null, with ``"reject"`` its line is
    quarantined, and with ``"fail"`` nothing is written. Previously quarantined lines of these
    partitions are replaced along with their rows. Any shuffle or sort runs on the unparsed lines,
    which are several times smaller than the parsed rows. Only partitions with rejected lines are
    read a second time.
    """
    validate_on_error(on_error)
    typed_spec = zones.typed(feed)
    quarantine_spec = zones.quarantine(feed)
    violations = line_violations(feed)
    accepted_lines = read_lines(partitions).select(LINE.name, *zones.keys)
    if not clustered:
        accepted_lines = cluster_by_partition(accepted_lines, typed_spec)
    # Observe after the shuffle: a stage that outputs no rows is pruned along with its observations.
    is_rejected = size("failed_columns") > 0
    observation = Observation()
    if on_error != "null":
        partition_values = struct(
            *(accepted_lines[key].cast("string") for key in zones.keys)
        )
        rejects_metric = collect_set(when(is_rejected, partition_values)).alias(
            "with_rejects"
        )
        validated_lines = with_failed_columns(accepted_lines, violations).observe(
            observation, rejects_metric
        )
        accepted_lines = filter_valid_rows(validated_lines, typed_spec, on_error)
    rows = parse_typed_rows(accepted_lines.sortWithinPartitions(*zones.keys), feed)
    with (
        replacing_partitions(rows.sparkSession, typed_spec, partitions),
        replacing_partitions(rows.sparkSession, quarantine_spec, partitions),
    ):
        write_table(rows, typed_spec, clustered=True)
        if on_error == "reject" and (
            partitions_with_rejects := set(map(tuple, observation.get["with_rejects"]))
        ):
            reread_lines = read_lines(
                _filter_partitions(partitions, zones.keys, partitions_with_rejects)
            )
            rejected_lines = with_failed_columns(reread_lines, violations).filter(
                is_rejected
            )
            write_table(rejected_lines, quarantine_spec, clustered=clustered)


def _filter_partitions(
    partitions: Partitions, keys: list[str], key_values: set[tuple]
) -> Partitions:
    """Return the matching partitions, or all if a typed key is formatted differently (07 vs 7)."""
    by_values = {
        tuple(str(partition[key]) for key in keys): partition
        for partition in partitions
    }
    return (
        [by_values[values] for values in key_values]
        if key_values <= by_values.keys()
        else partitions
    )


def _group_current_by_feed(
    files: list[dict], zones: Zones
) -> list[tuple[Feed, list[dict]]]:
    current_files = [file for file in files if file["status"] == "current"]
    grouped = [
        (feed, [f for f in current_files if f["feed"] == feed.name])
        for feed in zones.feeds
    ]
    return [(feed, feed_files) for feed, feed_files in grouped if feed_files]


def _run_per_feed(
    spark: SparkSession,
    zones: Zones,
    step: Callable[[Feed, list[dict]], None],
    files: list[dict],
) -> None:
    run_concurrently(
        spark,
        [
            partial(step, *feed_group)
            for feed_group in _group_current_by_feed(files, zones)
        ],
    )


def _read_file_lines(
    spark: SparkSession, landing: str, files: list[dict], spec: TableSpec
) -> DataFrame:
    marked_paths = [path for file in files for path in file.get("marked", [])]
    return read_landed_lines(
        spark, landing, [file["entry"] for file in files], spec, marked_paths
    )


def _read_delivery_lines(
    spark: SparkSession, landing: str, feed: Feed, deliveries: list[dict]
) -> DataFrame:
    lines = _read_file_lines(spark, landing, deliveries, feed.raw)
    return _add_partition_keys(lines, feed, deliveries, Column("file_name"))


def _add_partition_keys(
    lines: DataFrame, feed: Feed, files: list[dict], by: Column
) -> DataFrame:
    """Return the lines of one chunk of ``files``, joined to their file's partition keys."""
    keys_df = create_local_df(
        lines.sparkSession, files, columns_to_ddl((by, *feed.raw.partition_keys))
    )
    return lines.join(broadcast(keys_df), by.name)


def _collect_file_stats(
    spark: SparkSession, landing: str, zones: Zones, files: list[dict]
) -> dict[str, dict]:
    """Return the ``line_count`` and ``marked`` part paths of each non-empty file, by file name."""
    line_delimiters = {feed.name: feed.raw.delimiters.line for feed in zones.feeds}
    paths_by_delimiter = defaultdict(list)
    for file in files:
        path = landing_path = join_path(landing, file["entry"])
        if is_hidden(file["entry"]):
            # Spark tasks cannot open a hidden file under its original name.
            path = zones.unrouted_file(file["file_name"])
            copy_file(spark, landing_path, path)
        paths_by_delimiter[line_delimiters.get(file["feed"])].append(path)
    file_stats = (
        union_all(
            compute_file_stats(spark, paths, delimiter)
            for delimiter, paths in paths_by_delimiter.items()
        )
        .withColumn("entry", expr(entry_sql(percent_decode("file_path"))))
        .groupBy(expr(file_name_sql("entry")).alias("file_name"))
        .agg(
            F.sum("line_count").alias("line_count"),
            expr("collect_list(file_path) FILTER (WHERE marked)").alias("marked"),
        )
    )
    return {row["file_name"]: row for row in iter_control_rows(file_stats)}
