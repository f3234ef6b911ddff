from collections import Counter
from contextlib import ExitStack

import pytest

from lakewarden.frames import (
    broadcast_if_small,
    iter_control_rows,
    iter_chunks,
    salted_join,
    prepare_for_skew_join,
)
from lakewarden.functions.sql import literal, quote
from lakewarden.session import session_settings
from tests.helpers import bag, get_physical_plan

# Simulate a large join: auto-broadcast is off and a hot key exceeds the skew threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_skewed_partition_is_split_in_join_with_aggregate(spark):
    skewed_key_expr = "IF(id % 3 = 0, 0, id) AS key"
    df = spark.range(0, 90_000, 1, 8).selectExpr(skewed_key_expr, "md5(string(id))")
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_many_to_many_hot_key_across_partitions(spark):
    holders_df = spark.range(300).selectExpr(
        "IF(id < 290, 0, id) AS key", "id AS holder"
    )
    items_df = spark.range(295).selectExpr("IF(id < 200, 0, id) AS key", "id AS item")
    with session_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(holders_df, items_df, "key", by="holder")
        rows = joined_df.selectExpr(
            "key", "holder", "item", "spark_partition_id()"
        ).collect()
    assert bag(row[:3] for row in rows) == bag(holders_df.join(items_df, "key"))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 8


def test_broadcast_if_small_respects_max_rows(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        for row_count, expect_broadcast in ((10, True), (11, False)):
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(row_count), max_rows=10), "id"
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == expect_broadcast
            assert joined_df.count() == row_count


def test_iterates_all_control_rows_in_bounded_chunks(spark, chunks_of_three):
    chunks = [
        [row["id"] for row in chunk]
        for chunk in iter_chunks(iter_control_rows(spark.range(10)))
    ]
    assert chunks == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9]]


def test_sql_literals_and_identifiers_round_trip_special_characters(spark):
    strings = [
        "it's",
        "\\",
        "\\'",
        "${spark.master}",
        "a\nb\x00",
        "100\\%_",
        "𠮷",
        "--",
        "\\u0041",
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, strings))}").first()) == strings
    )
    assert spark.sql(f"SELECT 1 AS {quote('a`b.c')}").columns == ["a`b.c"]


def test_overlapping_session_settings_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_settings(spark, {key: "11"}))
        second.enter_context(session_settings(spark, {key: "12"}))
        first.close()
        assert spark.conf.get(key) == "12"
    assert spark.conf.get(key) == original_value


def test_session_settings_are_restored_after_exception(spark):
    original_conf = dict(spark.conf.getAll)
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, LARGE_SCALE_SETTINGS
    ):
        raise ZeroDivisionError
    assert dict(spark.conf.getAll) == original_conf
