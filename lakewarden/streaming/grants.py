"""Incrementally update the grant state from a stream of sheet lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewarden.frames import run_concurrently
from lakewarden.lake import GRANT_HISTORY, Lake
from lakewarden.operators import grants, requests
from lakewarden.schemas import SHEET_LINES
from lakewarden.sources.versioned import VersionedTable
from lakewarden.streaming.runner import read_table_stream, start_foreach_batch

QUARANTINE_TABLE = "quarantined_requests"


def stream_grant_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Merge the grant and revoke requests received since the last run and return the active grants.

    ``inbox`` is the Parquet folder to stream sheet lines from. It defaults to ``sheet_lines``.
    """
    lake = Lake(spark, data_dir, work_dir)
    lines = read_table_stream(
        spark, inbox or lake.source_path("sheet_lines"), SHEET_LINES
    )
    follow_requests(lines, lake).awaitTermination()
    return lake.grants().drop("detail")


def follow_requests(
    sheet_lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of requests into the lake's grants and quarantine invalid requests.

    Requests are validated independently because the rest of their sheet may not have arrived yet.
    The history table records the latest grant and revoke of each permission, so late requests are
    applied in ``seq`` order and replaying a micro-batch is idempotent. Batch jobs that use the same
    work folder update the same history. Each micro-batch appends only its own changes. These are
    periodically compacted into a new snapshot, and the stream then expires its own older commits.
    """
    history = VersionedTable(lake.spark, lake.path(GRANT_HISTORY))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = requests.resolve_principals(batch_df, lake.table("lake_roles"))
        validated_df = requests.validate_requests(resolved_df)
        quarantine_writer = requests.get_invalid_requests(validated_df).write.mode(
            "overwrite"
        )
        changes = grants.requests_to_changes(validated_df.filter("problem IS NULL"))
        run_concurrently(
            lake.spark,
            [
                lambda: quarantine_writer.parquet(
                    lake.path(QUARANTINE_TABLE, f"batch_id={batch_id}")
                ),
                lambda: _merge_changes(lake, history, changes),
            ],
        )

    permission_requests = requests.filter_by_scripts(
        sheet_lines, requests.PERMISSION_SCRIPTS
    )
    return start_foreach_batch(
        permission_requests,
        process_batch,
        lake.path("checkpoints", GRANT_HISTORY),
        every,
    )


def _merge_changes(lake: Lake, history: VersionedTable, changes: DataFrame) -> None:
    if history.read() is None:
        initial_history = grants.init_history(lake.grants(distinct=False))
        history.publish(grants.extend_history(initial_history, changes))
        return
    history.append(grants.merge_history(grants.changes_to_history(changes)))
    if history.needs_compaction():
        history.publish(lake.grant_history())
        history.expire_own_steps()
