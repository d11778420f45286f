from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from greengold.operators import joins
from greengold.plans.feeds import changefiles
from greengold.plans.reports.journals import incremental_journal_counts
from greengold.plans.reports.status import log_articles_by_status
from greengold.plans.usage.demand import oa_status_at_request_time
from greengold.plans.warehouse import dumps, history, loads
from greengold.plans.warehouse.tables import HISTORY, LIVE, QUARANTINE
from greengold.schemas import ARTICLE_SCHEMA, HISTORY_RECORD_SCHEMA
from greengold.sources.dumps import LateDumpError
from greengold.sources.store import Store
from greengold.specs import load_sql
from tests.helpers import (
    AS_OF,
    ago,
    assert_matches_sql,
    row_multiset,
    log_row,
    pub_row,
    response,
    history_row,
    write_dump,
    write_text,
)


def test_interrupted_load_resumes_from_staged_batch(
    spark, make_source, target, monkeypatch
):
    existing_tables = {
        "api_live": [
            {"doi": "a", "updated": AS_OF, "title": "newer"},
            {"doi": "b"},
            {"doi": None},
        ],
        "api_history": [
            history_row("a", ago(days=2), title="first try"),
            history_row("a", ago(days=90), title="old"),
        ],
    }
    malformed_row = {"id": "c", "updated": AS_OF, "response_jsonb": "[]"}
    row_before_lookback = pub_row("b", ago(days=2, microseconds=1))
    source = make_source(
        pub=[
            pub_row("a", ago(days=2), title="loaded"),
            row_before_lookback,
            malformed_row,
        ],
        **existing_tables,
    )
    store = Store(spark, source, target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loads, "merge_history", lambda *_: 1 / 0)
        loads.warehouse_ingest(spark, source, target, as_of=AS_OF)
    assert store.has(LIVE) and not store.has(HISTORY)

    make_source(
        pub=[pub_row("a", ago(days=1), title="changed meanwhile")], **existing_tables
    )
    for _ in range(2):
        live_df = loads.warehouse_ingest(spark, source, target, as_of=AS_OF)
    assert row_multiset(live_df, "doi", "title") == row_multiset(
        [("a", "loaded"), ("b", None), (None, None)]
    )
    assert row_multiset(store.read(HISTORY), "record.title") == row_multiset(
        ["loaded", "old"]
    )
    assert row_multiset(store.read(QUARANTINE), "line") == row_multiset(["[]"])
    assert row_multiset(
        store.read("weekly_change_stats"), "num_changed", "num_changed_title"
    ) == row_multiset([(1, 1)])
    assert spark.read.parquet(f"{target}/{LIVE}").columns[:-1] == ARTICLE_SCHEMA.names
    assert (
        spark.read.parquet(f"{target}/{HISTORY}").select("record.*").columns
        == HISTORY_RECORD_SCHEMA.names
    )


def test_strict_load_fails_before_writing_any_table(spark, make_source, target):
    source = make_source(pub=[pub_row("a", AS_OF, published_date="soon")])
    with pytest.raises(PySparkException, match="Bad cast to date: soon"):
        loads.warehouse_ingest(spark, source, target, as_of=AS_OF, strict=True)
    store = Store(spark, source, target)
    assert not any(map(store.has, (loads.STAGING, QUARANTINE, LIVE, HISTORY)))


def test_load_validates_batch_staged_by_another_job(spark, make_source, target):
    source = make_source(pub=[pub_row("a", AS_OF, is_oa="maybe")])
    incremental_journal_counts(spark, source, target, as_of=AS_OF)
    with pytest.raises(PySparkException, match="Bad cast to boolean: maybe"):
        loads.warehouse_ingest(spark, source, target, as_of=AS_OF, strict=True)
    with pytest.raises(ValueError, match="staged with another look-back"):
        loads.warehouse_ingest(spark, source, target, as_of=AS_OF, look_back_days=5)
    assert not any(map(Store(spark, source, target).has, (LIVE, HISTORY)))


def test_lookback_can_be_extended_and_list_cap_disabled(spark, make_source):
    source = make_source(
        pub=[
            pub_row("a", ago(days=10), z_authors=[{}] * 12),
            pub_row("b", ago(days=11)),
        ]
    )
    live_df = loads.warehouse_ingest(spark, source, look_back_days=10, list_cap=0)
    assert row_multiset(live_df, "doi", "num_authors") == row_multiset([("a", 12)])
    for export in (
        changefiles.export_daily_changefile,
        changefiles.export_weekly_changefile,
    ):
        assert export(spark, source, look_back_days=10).count() == 1


def test_overlapping_loads_rewrite_only_affected_partitions(spark, make_source, target):
    source = make_source(
        pub=[pub_row("a", ago(days=1))],
        api_history=[history_row("a", ago(days=3)), history_row("b", None)],
    )
    loads.warehouse_history_merge(spark, source, target, as_of=ago(days=1))
    merged_df = loads.warehouse_history_merge(spark, source, target, as_of=AS_OF)
    assert row_multiset(merged_df, "doi", "updated") == row_multiset(
        [("a", ago(days=1)), ("a", ago(days=3)), ("b", None)]
    )
    partitions = [path.name for path in Path(target, HISTORY).glob("*/period=2*")]
    assert sorted(partitions) == [
        "period=20240128",
        "period=20240130",
        "period=20240130",
    ]

    make_source(pub=[pub_row("c", AS_OF) | {"response_jsonb": response("c", None)}])
    merged_df = loads.warehouse_history_merge(spark, source, target, as_of=ago(days=-1))
    assert row_multiset(merged_df.filter("updated IS NULL"), "doi") == row_multiset(
        "bc"
    )


def test_only_small_past_months_use_monthly_partitions(
    spark, make_source, target, monkeypatch
):
    monkeypatch.setattr("greengold.plans.warehouse.tables.SMALL_MONTH_ROWS", 3)
    existing_history = [
        history_row("a", datetime(2023, *month_day))
        for month_day in ((10, 1), (10, 1), (10, 2), (11, 1), (11, 20))
    ]
    source = make_source(pub=[pub_row("b", AS_OF)], api_history=existing_history)
    loads.warehouse_history_merge(spark, source, target, as_of=AS_OF)
    make_source(
        pub=[
            pub_row("a", AS_OF)
            | {"response_jsonb": response("a", datetime(2023, 11, 20), title="new")}
        ]
    )
    loads.warehouse_history_merge(spark, source, target, as_of=ago(days=-1))
    store = Store(spark, source, target)
    assert store.partitions(HISTORY) == {"20231001", "20231002", "20231100", "20240131"}
    assert row_multiset(store.read(HISTORY), "record.title") == row_multiset(
        ["new"] + [None] * 5
    )
    weekly_stats_df = history.weekly_change_stats(
        spark, source, target, as_of=datetime(2023, 11, 25)
    )
    assert row_multiset(
        weekly_stats_df, "num_changed", "num_changed_title"
    ) == row_multiset([(1, 1)])


def test_incremental_catch_up_matches_single_run(spark, make_source, target, tmp_path):
    source = make_source(api_live=[{"doi": "a"}, {"doi": "z"}])
    dump_dir = tmp_path / "dumps"
    first_dump_time = AS_OF
    second_dump_time = AS_OF + timedelta(days=1)
    write_dump(
        dump_dir,
        first_dump_time,
        [response("a"), response("b", title="x"), response(None), "connection lost"],
    )
    write_dump(
        dump_dir,
        second_dump_time,
        [response("a", ago(days=1))] * 2
        + [response("b", title="y"), response(None), ""],
    )
    loads.warehouse_catch_up(
        spark, source, target, dumps=dump_dir, until=first_dump_time
    )
    loads.warehouse_catch_up(spark, source, target, dumps=dump_dir)
    for store in (Store(spark, source, target), Store(spark, source)):
        live_df = loads.warehouse_catch_up(spark, source, store.target, dumps=dump_dir)
        assert row_multiset(live_df, "doi", "updated", "dump_time") == row_multiset(
            [("a", ago(days=1), second_dump_time)] * 2
            + [
                ("b", AS_OF, second_dump_time),
                (None, AS_OF, first_dump_time),
                (None, AS_OF, second_dump_time),
                ("z", None, None),
            ]
        )
        versions = row_multiset(store.read(HISTORY), "doi", "record.title")
        assert versions == row_multiset(
            [("a", None)] * 3 + [("b", "y")] + [(None, None)] * 2
        )
        assert row_multiset(store.read(QUARANTINE), "line") == row_multiset(
            ["connection lost"]
        )
        assert row_multiset(
            store.read(loads.APPLIED_DUMPS), "dump_time"
        ) == row_multiset([first_dump_time, second_dump_time])


def test_catch_up_fails_on_late_dump_unless_accepted(
    spark, make_source, target, tmp_path
):
    source = make_source()
    dump_dir = tmp_path / "dumps"
    write_dump(dump_dir, datetime(2024, 2, 2), [response("in time")])
    loads.warehouse_catch_up(spark, source, target, dumps=dump_dir)
    # This corrupt content would fail the run if an already applied dump were read again.
    next(dump_dir.iterdir()).write_text("not gzip")
    write_dump(dump_dir, datetime(2024, 2, 1), [response("late")])
    with pytest.raises(LateDumpError, match="Dumps of 2024-02-01 00:00:00 came after"):
        loads.warehouse_catch_up(spark, source, target, dumps=dump_dir)
    live_df = loads.warehouse_catch_up(
        spark, source, target, dumps=dump_dir, accept_late=True
    )
    assert row_multiset(live_df, "doi") == row_multiset(["in time", "late"])


def test_dump_repair_is_applied_once_and_preserves_timestamps(
    spark, make_source, target, tmp_path
):
    line = response("a", title='$\\alpha$ "q"')
    dump_dir = tmp_path / "dumps"
    write_dump(dump_dir, AS_OF, [line, " ", "no\rJSON"])
    write_text(dump_dir / "2024-02-01T120000.25" / "part-0.txt", "{}\n")
    repaired_df = dumps.repair_text_dump(
        spark, make_source(), target, as_of=AS_OF, dumps=dump_dir
    )
    assert row_multiset(repaired_df) == row_multiset(
        [
            (AS_OF, line),
            (AS_OF, "no\rJSON"),
            (datetime(2024, 2, 1, 12, 0, 0, 250000), "{}"),
        ]
    )
    assert all(path.endswith(".gz") for path in repaired_df.inputFiles())
    parsed_df = dumps.parse_articles(
        spark, make_source(), target, as_of=AS_OF, dumps=dump_dir
    )
    assert row_multiset(parsed_df, "title") == row_multiset(['$\\alpha$ "q"', None])
    assert row_multiset(
        Store(spark, make_source(), target).read("unparsed_lines"), "line"
    ) == row_multiset(["no\rJSON"])


def test_rejects_file_without_dump_timestamp(spark, make_source, tmp_path):
    write_text(tmp_path / "dumps" / "notes.txt", "{}\n")
    with pytest.raises(PySparkException, match="No dump time"):
        dumps.repair_text_dump(spark, make_source(), dumps=tmp_path / "dumps")


@pytest.mark.parametrize("stored", [False, True])
def test_timestamp_ties_are_broken_by_greatest_json_data(
    spark, make_source, target, stored
):
    documents = [
        ("a", "green", "b"),
        ("a", "gold", "a"),
        ("a", "closed", None),
        ("A", "hybrid", "c"),
    ]
    tied_rows = [
        history_row(doi, AS_OF, oa_status=status, json_data=text)
        for doi, status, text in documents
    ]
    older_row = history_row("a", ago(days=1), oa_status="bronze", json_data="z")
    source = make_source(
        api_history=[*tied_rows, older_row],
        request_logs=[log_row("2024-01-31 01:00:00", "a")],
    )
    if stored:
        loads.warehouse_history_merge(spark, source, target, as_of=AS_OF)
    snapshot_df = history.live_table_at_time(
        spark, source, target, as_of=AS_OF, instant=AS_OF
    )
    assert row_multiset(snapshot_df, "doi", "oa_status") == row_multiset(
        [("a", "green"), ("A", "hybrid")]
    )
    assert row_multiset(
        oa_status_at_request_time(spark, source, target), "oa_status"
    ) == row_multiset(["hybrid"])


def test_weekly_stats_match_sql_with_key_broadcast_disabled(spark, data_dir, settings):
    settings({joins.BROADCAST_LIMIT_CONF: 0})
    source = data_dir / "sf0.01"
    assert_matches_sql(
        history.weekly_change_stats(spark, source),
        load_sql("weekly_change_stats"),
        source,
    )


def test_status_backfill_counts_at_midnight_and_preserves_logged_rows(
    spark, make_source, target
):
    versions = [
        history_row("a", ago(days=30), oa_status="closed"),
        history_row("a", ago(days=1), oa_status="green"),
        history_row("b", ago(days=1, microseconds=-1)),
    ]
    source = make_source(api_history=versions, api_live=[{"oa_status": "gold"}])
    log_articles_by_status(spark, source, target, as_of=ago(hours=5))
    series_df = history.backfill_status_series(
        spark, source, target, as_of=AS_OF, first_day=date(2024, 1, 29)
    )
    expected = [
        ("closed", ago(days=2), 1),
        ("green", ago(days=1), 1),
        ("green", AS_OF, 1),
        ("null", AS_OF, 1),
    ]
    assert row_multiset(series_df) == row_multiset(expected)
    assert row_multiset(
        Store(spark, source, target).read(history.STATUS_SERIES)
    ) == row_multiset([*expected, ("gold", ago(hours=5), 1)])
