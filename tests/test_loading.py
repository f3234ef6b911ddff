from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from lakewarden.operators import archive, loading
from lakewarden.operators.archive import locate_files
from lakewarden.operators.loading import Zones, raw_to_typed, route_to_raw
from lakewarden.plans.ingest import (
    landing_to_sql,
    load_clean_deliveries,
    routing_report,
)
from lakewarden.session import session_settings
from lakewarden.sources import versioned
from lakewarden.sources.landing import list_landing
from lakewarden.sources.tables import read_table
from lakewarden.sources.text import scan_lines
from lakewarden.sources.versioned import VersionedTable
from lakewarden.spec import CSV_SERDE
from lakewarden.streaming.landing import route_landing_files, stream_landing_to_typed
from tests.helpers import (
    VISITS_FEED,
    bag,
    get_file_mtimes,
    create_df,
    run_job,
    create_test_lake,
    write_file,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def zones(tmp_path):
    return Zones(str(tmp_path / "lake"), [VISITS_FEED])


def typed(spark, zones):
    return bag(read_table(spark, zones.typed(VISITS_FEED)).select("visitor", "site"))


def inject_failure(monkeypatch, target, attr_name):
    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError("stopped")

    monkeypatch.setattr(target, attr_name, raise_interrupted)


def test_landing_to_sql_end_to_end(spark, landing, zones, database):
    write_file(landing / "visits_01_v2.txt", "V|old|1", arrived=100)
    write_file(
        landing / "visits_01_v1.txt", "V|a|1.25", "", "V|too long|x", arrived=200
    )
    write_file(landing / "visits_02_v10.txt", "V|lost|1", arrived=100)
    write_file(landing / "visits_02_v9.txt", "V|b|2", "V|b|2", arrived=100)
    write_file(landing / "file_name=visits_03_v1.txt" / "part-0", "V|c|3")
    write_file(landing / "file_name=visits_03_v1.txt" / "part-1", "V|d|4")
    query = (
        "SELECT site, count(*), count(visitor), sum(hours) FROM visits GROUP BY site"
    )
    expected = bag([("01", 3, 1, Decimal("1.3")), ("02", 2, 2, 4), ("03", 2, 2, 7)])
    assert bag(landing_to_sql(spark, landing, zones, database, query)) == expected
    raw_df = (
        spark.table(f"{database}.visits_raw")
        .filter("site = '01'")
        .select("id", "hours")
    )
    assert bag(raw_df) == bag([("a", "1.25"), (None, None), ("too long", "x")])

    mtimes_before = get_file_mtimes(zones.root)
    assert bag(landing_to_sql(spark, landing, zones, database, query)) == expected
    assert get_file_mtimes(zones.root) == mtimes_before

    write_file(landing / "visits_01_v3.txt", arrived=300)
    write_file(landing / "visits_02_v9.txt", "V|sent|9", arrived=400)
    write_file(landing / "visits_04_v1.txt", "V|e|5")
    expected = bag([("02", 1, 1, 9), ("03", 2, 2, 7), ("04", 1, 1, 5)])
    assert bag(landing_to_sql(spark, landing, zones, database, query)) == expected


def test_empty_landing_zone_creates_empty_tables(spark, landing, zones, database):
    assert (
        landing_to_sql(spark, landing, zones, database, "SELECT * FROM visits").count()
        == 0
    )


@pytest.mark.parametrize(
    "empty", ["visits_01_v2.txt", "file_name=visits_01_v2.txt/part-0"]
)
def test_empty_delivery_clears_the_only_partition(
    spark, landing, zones, database, empty
):
    union_query = "SELECT site FROM visits UNION ALL SELECT id FROM visits_raw"
    write_file(landing / "visits_01_v1.txt", "V|a|1", arrived=100)
    assert landing_to_sql(spark, landing, zones, database, union_query).count() == 2
    write_file(landing / empty)
    assert landing_to_sql(spark, landing, zones, database, union_query).count() == 0
    assert read_table(spark, zones.raw(VISITS_FEED)).collect() == []


def test_rerun_recovers_from_failure_before_conversion(
    spark, landing, zones, database, monkeypatch
):
    write_file(landing / "visits_01_v1.txt", "V|a|1")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(patch, loading, "write_table")
        landing_to_sql(spark, landing, zones, database, "SELECT 1")
    landing_to_sql(spark, landing, zones, database, "SELECT 1")
    assert typed(spark, zones) == bag([("a", "01")])


def test_strict_conversion_validates_only_selected_partitions(spark, landing, zones):
    write_file(landing / "visits_01_v1.txt", "V|a|1")
    write_file(landing / "visits_02_v1.txt", "V|b|1", "V|c|many")
    route_to_raw(list_landing(spark, landing), landing, zones)
    raw_to_typed(spark, zones, VISITS_FEED, [{"site": "01"}], on_error="fail")
    with pytest.raises(Exception, match="bad values in hours"):
        raw_to_typed(spark, zones, VISITS_FEED, on_error="fail")
    assert typed(spark, zones) == bag([("a", "01")])


def test_full_conversion_clears_partitions_without_valid_rows(spark, landing, zones):
    for version, lines in enumerate([["V|a|1"], ["V|a|rejected"]]):
        write_file(landing / f"visits_01_v{version}.txt", *lines, arrived=version + 1)
        route_to_raw(list_landing(spark, landing), landing, zones)
        raw_to_typed(spark, zones, VISITS_FEED, on_error="reject")
    assert typed(spark, zones) == bag([])


def test_only_partitions_with_rejects_are_read_twice(spark, zones):
    line_by_site = {"01": "V|a|1", "02": "V|b|many"}
    read_calls = []

    def read_partitions(partitions):
        read_calls.append([partition["site"] for partition in partitions])
        return create_df(
            spark,
            [(line_by_site[site], site) for site in read_calls[-1]],
            "line string, site string",
        )

    loading.load_lines(
        read_partitions,
        zones,
        VISITS_FEED,
        [{"site": site} for site in line_by_site],
        "reject",
    )
    assert read_calls == [["01", "02"], ["02"]]
    assert bag(read_table(spark, zones.quarantine(VISITS_FEED))) == bag(
        [("V|b|many", ["hours"], "02")]
    )
    line_by_site["01"] = "V|a|none"
    loading.load_lines(read_partitions, zones, VISITS_FEED, [{"site": "01"}], "reject")
    assert (
        not typed(spark, zones)
        and read_table(spark, zones.quarantine(VISITS_FEED)).count() == 2
    )
    empty_df = (
        spark.range(9)
        .selectExpr("string(id) AS line", "'01' AS site")
        .filter("line = ''")
    )
    loading.load_lines(
        lambda _: empty_df, zones, VISITS_FEED, [{"site": "01"}], "reject"
    )
    assert read_table(spark, zones.quarantine(VISITS_FEED)).count() == 1


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_routing_is_independent_of_file_order_and_batch_size(
    spark, landing, zones, files_per_batch
):
    def run_routing():
        query = route_landing_files(
            spark, landing, zones, files_per_batch=files_per_batch
        )
        query.awaitTermination()

    write_file(
        landing / "visits_01_v2.txt",
        " new|",
        "",
        " new|",
        arrived=900 * SECONDS_PER_DAY,
    )
    write_file(landing / "visits_02_v1.txt", "gone", arrived=900 * SECONDS_PER_DAY)
    write_file(landing / "VISITS [1]+%20.TXT", "stray", arrived=900 * SECONDS_PER_DAY)
    run_routing()
    write_file(landing / "visits_01_v1.txt", "old", arrived=SECONDS_PER_DAY)
    write_file(landing / "visits_03_v1.txt", "late", arrived=SECONDS_PER_DAY)
    run_routing()
    write_file(landing / "visits_02_v2.txt", arrived=901 * SECONDS_PER_DAY)
    write_file(landing / "empty.tmp", arrived=901 * SECONDS_PER_DAY)
    run_routing()
    assert bag(routing_report(spark, zones)) == bag(
        [
            ("visits_01_v1.txt", "superseded", "01", 1, 0),
            ("visits_01_v2.txt", "current", "01", 3, 3),
            ("visits_02_v1.txt", "superseded", "02", 1, 0),
            ("visits_02_v2.txt", "current", "02", 0, 0),
            ("visits_03_v1.txt", "current", "03", 1, 1),
            ("VISITS [1]+%20.TXT", "unrouted", None, 1, 0),
            ("empty.tmp", "unrouted", None, 0, 0),
        ]
    )
    raw_df = scan_lines(spark, zones.raw(VISITS_FEED), "site = '01'").select("line")
    assert bag(raw_df) == bag([(" new|",), ("",), (" new|",)])
    unrouted_df = scan_lines(spark, zones.unrouted).select("file_name", "line")
    assert bag(unrouted_df) == bag([("VISITS [1]+%20.TXT", "stray")])
    assert Path(zones.unrouted.location, "file_name=empty.tmp").is_dir()


def test_csv_header_is_skipped_once_per_delivery_in_batch_stream_and_raw_view(
    spark, landing, tmp_path, database
):
    raw_spec = replace(
        VISITS_FEED.raw, serde=CSV_SERDE, properties={"skip.header.line.count": "1"}
    )
    feed = replace(VISITS_FEED, raw=raw_spec)
    lines = [f'V,"{n}",1' for n in range(600)]
    write_file(landing / "visits_01_v1.txt", "kind,id,hours", *lines, "")
    write_file(
        landing / "file_name=visits_02_v1.txt" / "part-0",
        "\ufeffkind,id,hours",
        lines[0],
    )
    write_file(landing / "file_name=visits_02_v1.txt" / "part-1", *lines[1:])
    expected = bag((str(n), site) for n in range(600) for site in ("01", "02"))
    batch_zones, stream_zones = (
        Zones(str(tmp_path / name), [feed]) for name in ("batch", "stream")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        batch_df = landing_to_sql(
            spark, landing, batch_zones, database, "SELECT visitor, site FROM visits"
        )
        stream_landing_to_typed(spark, landing, stream_zones).awaitTermination()
    assert bag(batch_df) == typed(spark, stream_zones) == expected
    assert bag(spark.table(f"{database}.visits_raw").select("id", "site")) == expected
    assert read_table(spark, stream_zones.quarantine(feed)).count() == 0


def test_backlog_is_processed_in_chunks(
    spark, landing, zones, chunks_of_three, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_VERSION", 4)
    for site in range(10):
        write_file(landing / f"visits_{site}_v1.txt", "V|a|1")
    stream_landing_to_typed(spark, landing, zones).awaitTermination()
    assert typed(spark, zones) == bag(("a", str(site)) for site in range(10))
    assert VersionedTable(spark, zones.path("ledgers", "typed")).read().count() == 10


def test_routing_preserves_bom_and_marks_hidden_files_unrouted(spark, landing, zones):
    (landing / "visits_01_v1.txt").write_bytes("\ufeffV|a\r\nV|a\rV|b".encode())
    for name in ("_notes.txt", ".draft", "upload._COPYING_"):
        write_file(landing / name, "one", "two")
    route_landing_files(spark, landing, zones).awaitTermination()
    raw_bytes = b"".join(
        Path(file).read_bytes()
        for file in get_file_mtimes(zones.raw(VISITS_FEED).location)
    )
    assert sorted(raw_bytes.decode().split()) == ["V|a", "V|b", "\ufeffV|a"]
    unrouted_rows = [
        (name, "unrouted", None, 2, 0) for name in ("_notes.txt", ".draft")
    ]
    expected = [("visits_01_v1.txt", "current", "01", 3, 3), *unrouted_rows]
    assert bag(routing_report(spark, zones)) == bag(expected)
    assert scan_lines(spark, zones.unrouted).count() == 4


def test_incremental_routing_does_not_reread_or_rewrite_processed_files(
    spark, landing, zones
):
    write_file(landing / "visits_01_v1.txt", "a", "b", arrived=100)
    route_to_raw(list_landing(spark, landing), landing, zones)
    mtimes_before = get_file_mtimes(zones.root)
    write_file(
        landing / "visits_01_v1.txt",
        "changed, so that a reread would show",
        arrived=100,
    )
    write_file(landing / "visits_02_v1.txt", "c")
    route_to_raw(list_landing(spark, landing), landing, zones)
    counts_df = routing_report(spark, zones).select("site", "line_count")
    assert bag(counts_df) == bag([("01", 2), ("02", 1)])
    assert mtimes_before.items() <= get_file_mtimes(zones.root).items()


def test_archiving_empties_landing_zone_without_data_loss(
    spark, landing, zones, monkeypatch
):
    def route_and_archive():
        route_landing_files(spark, landing, zones, archive=True).awaitTermination()

    write_file(landing / "visits_01_v2.txt", "\ufeffnew", "", arrived=200)
    write_file(landing / "file_name=a b%3F.doc" / "part-0", "é")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure(patch, archive, "move")
        route_and_archive()
    assert len(list(landing.iterdir())) == 2
    write_file(landing / "_hidden", "first", arrived=100)
    route_and_archive()
    write_file(landing / "visits_01_v1.txt", "older", arrived=100)
    write_file(landing / "visits_02_v1.txt")
    write_file(landing / "_hidden", "sent again", arrived=200)
    route_and_archive()
    assert list(landing.iterdir()) == []
    assert bag(locate_files(spark, landing, zones)) == bag(
        [
            ("visits_01_v2.txt", "archive", "site=01", 2, 4),
            ("visits_01_v1.txt", "archive", "site=01", 1, 5),
            ("visits_02_v1.txt", "archive", "site=02", 0, 0),
            ("a b?.doc", "unrouted", None, 1, 1),
            ("_hidden", "unrouted", None, 1, 10),
        ]
    )
    assert scan_lines(spark, zones.raw(VISITS_FEED)).count() == 2

    write_file(landing / "visits_01_v1.txt", "sent again", arrived=300)
    route_and_archive()
    assert bag(scan_lines(spark, zones.raw(VISITS_FEED)).select("line")) == bag(
        [("sent again",)]
    )
    replaced_contents = {
        Path(file).read_text() for file in get_file_mtimes(zones.path("replaced"))
    }
    assert list(landing.iterdir()) == [] and {"first\n", "older\n"} <= replaced_contents


def test_stream_overwrites_typed_and_quarantine_partitions_together(
    spark, landing, zones, monkeypatch
):
    def run_stream():
        stream_landing_to_typed(spark, landing, zones).awaitTermination()
        return typed(spark, zones), bag(
            read_table(spark, zones.quarantine(VISITS_FEED))
        )

    write_file(landing / "visits_01_v1.txt", "V|a|1", "V|b|100", arrived=100)
    write_file(landing / "visits_02_v1.txt", "V|c|1", arrived=100)
    assert run_stream() == (
        bag([("a", "01"), ("c", "02")]),
        bag([("V|b|100", ["hours"], "01")]),
    )

    write_file(landing / "visits_01_v2.txt", "V|a|1", "V|b|10", arrived=200)
    write_file(landing / "visits_02_v2.txt", "V|c too|?", arrived=200)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure(patch, VersionedTable, "append")
        run_stream()
    expected_rejects = bag([("V|c too|?", ["visitor", "hours"], "02")])
    assert run_stream() == (bag([("a", "01"), ("b", "01")]), expected_rejects)

    mtimes_before = get_file_mtimes(zones.typed(VISITS_FEED).location)
    loading.load_to_typed(list_landing(spark, landing), landing, zones)
    assert get_file_mtimes(zones.typed(VISITS_FEED).location) == mtimes_before


def test_running_stream_ingests_new_files(spark, landing, zones, tmp_path):
    query = stream_landing_to_typed(spark, landing, zones, every="1 second")
    try:
        for site in ("01", "02"):
            write_file(tmp_path / "upload", "V|a|1")
            (tmp_path / "upload").rename(landing / f"visits_{site}_v1.txt")
            query.processAllAvailable()
    finally:
        query.stop()
    assert typed(spark, zones) == bag([("a", "01"), ("a", "02")])


def test_strict_load_falls_back_to_latest_valid_delivery(spark, tmp_path):
    file_suffixes = ["1_01_v1", "1_01_v2", "1_02_v1", "1_03_v1"]
    lines = [
        (0, 1, "3|01|7|24"),
        (1, 1, "3|01|7|24"),
        (1, 2, "3|001|8|2024"),
        (2, 5, "|xyz"),
    ]
    lake = create_test_lake(
        spark,
        tmp_path,
        landing_files=[
            (i, f"reg_3wk_2024_{suffix}.txt", i)
            for i, suffix in enumerate(file_suffixes)
        ],
        landing_lines=lines,
    )
    assert bag(
        row[3:] for row in run_job(load_clean_deliveries, lake).collect()
    ) == bag(
        [
            ("01", 2, 1, "reg_3wk_2024_1_01_v1.txt", 1, False),
            ("02", 1, 1, None, 0, False),
            ("03", 1, 0, "reg_3wk_2024_1_03_v1.txt", 0, True),
        ]
    )
    assert bag(
        lake.published("failed_deliveries").select("file_id", "failed_columns")
    ) == bag(
        [
            (1, ["file_campus_registered_code", "file_year_registered"]),
            (2, ["file_campus_registered_code"]),
        ]
    )
