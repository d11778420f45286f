"""Test that streams give the same result in one micro-batch as with a restart and replay after each file."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from greengold.functions.times import format_file_timestamp
from greengold.session import run_concurrently
from greengold.sources.store import Store
from greengold.streaming import changes, health, requests
from tests.helpers import (
    AS_OF,
    ago,
    row_multiset,
    log_row,
    request_line,
    response,
    write_dump,
    write_table,
    write_text,
)

DAYS = [AS_OF + timedelta(days=offset) for offset in range(4)]


def drop_last_checkpoint_commit(target: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after the store commits but before Spark does."""
    last_commit = max(Path(target).glob("_streams/*/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture(params=["at once", "with crashes"])
def stream(request, spark, target):
    def run(job, source, write_batch, batches, **options):
        min_batch_options = {
            "dumps_per_batch" if "dumps" in options else "files_per_batch": 1
        }
        for index, batch in enumerate(batches):
            if index and request.param == "with crashes":
                job(spark, source, target, **options, **min_batch_options)
                drop_last_checkpoint_commit(target)
            write_batch(index, batch)
        return job(spark, source, target, **options)

    return run


@pytest.fixture
def stream_dumps(stream, tmp_path):
    def run(job, source, dumps):
        dump_dir = tmp_path / "dumps"
        return stream(
            job,
            source,
            lambda _, dump: write_dump(dump_dir, *dump),
            dumps.items(),
            dumps=dump_dir,
        )

    return run


@pytest.fixture
def stream_rows(stream, tmp_path):
    def run(job, source, table, batches):
        def write_batch(index, rows):
            write_table(tmp_path / "arrivals" / f"{index}.parquet", table, rows)

        return stream(job, source, write_batch, batches, arrivals=tmp_path / "arrivals")

    return run


def test_warehouse_stream_keeps_records_from_latest_dump(
    spark, stream_dumps, make_source, target
):
    source = make_source(
        api_live=[{"doi": "a"}, {"doi": "a"}, {"doi": "z"}, {"doi": None}]
    )
    dumps = {
        DAYS[0]: [
            response("a", oa_status="gold"),
            response("b", oa_status="gold"),
            "[]",
            response("c", None),
        ],
        DAYS[1]: [
            response("a", ago(days=1), oa_status=status)
            for status in ("bronze", "green")
        ]
        + [response("b")],
    }
    live_df = stream_dumps(changes.stream_warehouse, source, dumps)
    expected = [("a", "green", 2), ("b", None, 1), ("z", None, 0), (None, None, 0)]
    assert row_multiset(live_df, "doi", "oa_status", "history_rows") == row_multiset(
        expected
    )
    reasons = row_multiset(
        Store(spark, source, target).read(changes.QUARANTINE), "reason"
    )
    assert reasons == row_multiset(["not a JSON object", "no DOI or update time"])


def test_version_stream_deduplicates_drops_late_versions_and_expires_state(
    spark, stream_dumps, make_source, target
):
    future = datetime(2030, 1, 1)
    cutoff = DAYS[1] - timedelta(days=2)
    dumps = {
        DAYS[0]: [
            response("a"),
            response("a"),
            response("future", future),
            response(None),
        ],
        DAYS[1]: [
            response("a"),
            response("a", cutoff),
            response("late", cutoff - timedelta(seconds=1)),
        ],
        DAYS[3]: [response("a"), response("future", future)],
    }
    versions_df = stream_dumps(changes.stream_versions, make_source(), dumps)
    assert row_multiset(versions_df) == row_multiset(
        [("a", AS_OF, DAYS[0]), ("future", future, DAYS[0]), ("a", cutoff, DAYS[1])]
    )
    assert row_multiset(
        Store(spark, make_source(), target).read(changes.RECENT_VERSIONS), "doi"
    ) == row_multiset(["future"])


def test_change_feed_emits_only_updates_newer_than_watermark(stream_dumps, make_source):
    source = make_source(
        daily_export_dates=[{"id": "b", "last_exported_update": AS_OF}, {"id": "a"}]
    )
    dumps = {
        DAYS[0]: [
            response("a", ago(hours=2)),
            response("a", ago(hours=4)),
            response("b"),
        ],
        DAYS[1]: [response("a", ago(hours=3)), response("b", DAYS[1])],
        DAYS[2]: [response("a", ago(hours=1)), response("b", DAYS[1])],
    }
    feed_df = stream_dumps(changes.stream_change_feed, source, dumps).drop("json_data")
    assert row_multiset(feed_df) == row_multiset(
        [
            ("a", ago(hours=2), DAYS[0]),
            ("a", ago(hours=1), DAYS[2]),
            ("b", DAYS[1], DAYS[1]),
        ]
    )


@pytest.mark.parametrize("dumps_per_batch", [None, 1])
def test_dumps_apply_atomically_and_in_order_regardless_of_mtime(
    spark, make_source, tmp_path, dumps_per_batch
):
    parts = [
        (DAYS[0], ago(hours=3)),
        (DAYS[0], ago(hours=2)),
        (DAYS[1], ago(hours=3)),
        (DAYS[1], ago(hours=1)),
    ]
    for index, (dump_time, updated) in enumerate(parts):
        path = (
            tmp_path / "dumps" / format_file_timestamp(dump_time) / f"part-{index}.txt"
        )
        write_text(path, response("a", updated))
        os.utime(path, (0, 10**9 - index * 3600))
    source = make_source()
    options = {"dumps": tmp_path / "dumps", "dumps_per_batch": dumps_per_batch}
    live_df = changes.stream_warehouse(spark, source, **options)
    assert row_multiset(live_df, "updated", "history_rows") == row_multiset(
        [(ago(hours=1), 3)]
    )
    versions_df = changes.stream_versions(spark, source, **options)
    assert row_multiset(versions_df, "first_dump", "updated") == row_multiset(
        [*parts[:2], parts[3]]
    )
    assert row_multiset(
        changes.stream_change_feed(spark, source, **options), "dump_time", "updated"
    ) == row_multiset(parts[1::2])


def test_stream_fails_on_late_dump_unless_accepted(
    spark, make_source, target, tmp_path
):
    run = partial(
        changes.stream_change_feed,
        spark,
        make_source(),
        target,
        dumps=tmp_path / "dumps",
    )
    write_dump(tmp_path / "dumps", DAYS[2], [response("in time")])
    run()
    write_dump(tmp_path / "dumps", DAYS[1], [response("late")])
    with pytest.raises(
        StreamingQueryException, match="Dumps of 2024-02-01 00:00:00 came after"
    ):
        run()
    assert row_multiset(run(accept_late=True), "doi") == row_multiset(
        ["in time", "late"]
    )


def test_ten_micro_batches_write_live_table_and_watermarks_once(
    spark, make_source, target, tmp_path
):
    dump_times = [AS_OF + timedelta(minutes=offset) for offset in range(10)]
    for dump_time in dump_times:
        write_dump(
            tmp_path / "dumps",
            dump_time,
            [response("a", min(dump_time, dump_times[7]))],
        )
    source = make_source(
        api_live=[{"doi": "a"}, {"doi": "z"}], daily_export_dates=[{"id": "z"}]
    )
    live_df, feed_df = run_concurrently(
        spark,
        *(
            partial(
                job, spark, source, target, dumps=tmp_path / "dumps", dumps_per_batch=1
            )
            for job in (changes.stream_warehouse, changes.stream_change_feed)
        ),
    )
    assert row_multiset(live_df, "doi", "updated", "history_rows") == row_multiset(
        [("a", dump_times[7], 8), ("z", None, 0)]
    )
    assert row_multiset(feed_df, "updated") == row_multiset(dump_times[:8])
    assert Store(spark, source, target).count_writes(changes.HISTORY) == 10
    for table in (changes.LIVE, changes.CHANGE_FEED_WATERMARKS):
        assert len(list(Path(target, table).glob("commit=*.replace.*"))) == 1


def test_long_running_stream_periodically_merges_into_live_table(
    spark, make_source, target, tmp_path
):
    for index, day in enumerate(DAYS[:2]):
        write_dump(tmp_path / "dumps", day, [response("a", title=str(index))])
    store = Store(spark, make_source(), target)
    options = {
        "dumps": tmp_path / "dumps",
        "dumps_per_batch": 1,
        "every": "1 second",
        "fold_every": 2,
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            changes.stream_warehouse, spark, store.source, target, **options
        )
        while (
            not future.done()
            and not Path(target, "_streams", changes.LIVE, "commits", "0").exists()
        ):
            wait([future], timeout=0.2)
        merged_titles = row_multiset(store.read(changes.LIVE), "title")
        for query in spark.streams.active:
            query.stop()
    assert merged_titles == row_multiset(["1"]) and future.result().count() == 1


def test_journal_lookup_is_built_once_per_run(
    spark, make_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        requests, "journals_by_doi", lookup_spy := Mock(wraps=requests.journals_by_doi)
    )
    for index in range(3):
        write_table(
            tmp_path / "in" / f"{index}.parquet",
            "request_logs",
            [log_row("2024-01-01 10:00:00", "a")],
        )
    source = make_source(api_live=[{"doi": "A", "journal_issn_l": "j"}])
    counts_df = requests.stream_journal_requests(
        spark, source, arrivals=tmp_path / "in", files_per_batch=1
    )
    assert (row_multiset(counts_df), lookup_spy.call_count) == (
        row_multiset([(date(2024, 1, 1), "j", 3, 0)]),
        1,
    )


def test_log_files_are_loaded_exactly_once_even_when_late(
    spark, stream, make_source, target, tmp_path
):
    line = request_line("2019-08-16 23:59:59", "a")
    files = {
        "dt=2019-08-17/2019-08-17-00.tsv.gz": [line, line, line[2:]],
        "2019-08-16-23.tsv.gz": [line],
    }

    def write_log_file(index, file):
        path = tmp_path / "archive" / "logs" / file[0]
        write_text(path, "\n".join(file[1]))
        write_text(path.with_suffix(".gz.tmp"), line)
        os.utime(
            path, (0, path.stat().st_mtime - index * timedelta(days=60).total_seconds())
        )

    loaded_df = stream(
        requests.stream_requests,
        make_source(),
        write_log_file,
        files.items(),
        archive=tmp_path / "archive",
    )
    assert row_multiset(loaded_df, "day") == row_multiset(
        [date(2019, 8, 17), date(2019, 8, 17), date(2019, 8, 16)]
    )
    assert row_multiset(
        Store(spark, make_source(), target).read(requests.QUARANTINE), "line"
    ) == row_multiset([line[2:]])


def test_late_requests_update_counts_for_their_event_date(stream_rows, make_source):
    articles = [
        ("a", "2", True),
        ("A", "1", False),
        ("b", "1", None),
        ("c", None, True),
    ]
    source = make_source(
        api_live=[
            dict(zip(("doi", "journal_issn_l", "is_oa"), row)) for row in articles
        ]
    )
    batches = [
        [log_row("2024-01-01 10:00:00", "a"), log_row("2024-01-30 10:00:00", "b")],
        [log_row("2024-01-01 11:00:00", doi) for doi in ("B", "c", "unknown")],
    ]
    counts_df = stream_rows(
        requests.stream_journal_requests, source, "request_logs", batches
    )
    assert row_multiset(counts_df) == row_multiset(
        [(date(2024, 1, 1), "1", 2, 1), (date(2024, 1, 30), "1", 1, 0)]
    )


def test_scrape_rates_match_per_window_counts(stream_rows, make_source):
    batches = [
        [
            (AS_OF, "timeout"),
            (ago(microseconds=1), "status_code=403"),
            (None, "never scraped"),
        ],
        [(ago(days=40), " "), *[(ago(hours=-1), "")] * 3],
    ]
    scrapes = [
        (time, error in ("timeout", " "))
        for rows in batches
        for time, error in rows
        if time
    ]
    expected = []
    for hours in (2, 8):
        for start in (ago(hours=offset) for offset in range(0, 1000, 2)):
            end = start + timedelta(hours=hours)
            if error_flags := [
                is_error for time, is_error in scrapes if start <= time < end
            ]:
                pages = len(error_flags) / hours
                errors = sum(error_flags) / hours
                expected.append(
                    (hours, start, end, pages, errors, errors / max(pages, 1))
                )
    pages = [
        [{"scrape_updated": time, "error": error} for time, error in rows]
        for rows in batches
    ]
    assert row_multiset(
        stream_rows(health.stream_scrape_rates, make_source(), "page_new", pages)
    ) == row_multiset(expected)


def refresh_row(doi, refresh_time, status_after="green"):
    return {
        "id": doi,
        "refresh_time": refresh_time,
        "oa_status_before": "closed",
        "oa_status_after": status_after,
    }


def test_articles_are_counted_once_per_window_and_transition(stream_rows, make_source):
    batches = [
        [
            refresh_row("a", AS_OF),
            refresh_row("a", AS_OF),
            refresh_row("a", ago(microseconds=1)),
            refresh_row(None, AS_OF),
        ],
        [
            refresh_row("a", ago(hours=-7)),
            refresh_row("b", AS_OF),
            refresh_row("a", AS_OF, "gold"),
            refresh_row("a", ago(days=50)),
        ],
    ]
    counts_df = stream_rows(
        health.stream_status_transitions, make_source(), "pub_refresh_result", batches
    )
    expected = [
        (AS_OF, "green", 2),
        (AS_OF, "gold", 1),
        (ago(hours=8), "green", 1),
        (ago(days=50), "green", 1),
    ]
    assert row_multiset(counts_df.drop("oa_status_before")) == row_multiset(expected)


def test_late_transitions_are_counted_without_state_store_or_full_scan(
    spark, make_source, target, tmp_path
):
    def run_batch(index, *times):
        write_table(
            tmp_path / "in" / f"{index}.parquet",
            "pub_refresh_result",
            [refresh_row("a", time) for time in times],
        )
        return health.stream_status_transitions(
            spark, make_source(), target, arrivals=tmp_path / "in"
        )

    run_batch(0, AS_OF, ago(days=5000))
    (pruned_file,) = Path(target, health.COUNTED_ARTICLES).glob(
        "*/day=2024-01-31/*.parquet"
    )
    pruned_file.write_text("made up for the test: not Parquet")
    counts_df = run_batch(1, ago(days=1), ago(days=5000))
    assert row_multiset(counts_df, "window_start", "num_dois") == row_multiset(
        [(AS_OF, 1), (ago(days=1), 1), (ago(days=5000), 1)]
    )
    assert not list(Path(target).glob("_streams/*/state"))


def test_stream_reads_source_table_by_default(spark, make_source):
    source = make_source(request_logs=[log_row("2024-01-01 10:00:00", "a")])
    assert row_multiset(requests.stream_requests(spark, source)) == row_multiset(
        [(date(2024, 1, 1), datetime(2024, 1, 1, 10), "a")]
    )
