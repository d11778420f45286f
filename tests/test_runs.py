"""Test restarting multi-step jobs after a partial failure."""

import pytest

from greengold.plans.feeds import changefiles
from greengold.plans.health.run import queue_upkeep_run
from greengold.plans.reports import run
from greengold.plans.usage import clients
from greengold.plans.warehouse import recovery
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, log_row, pub_row, history_row


def test_report_runs_record_all_changes_across_restart(
    spark, make_source, target, monkeypatch
):
    def make_article(status, year="2020", **extra_fields):
        return {
            "journal_issn_l": "j",
            "year": year,
            "oa_status": status,
            **extra_fields,
        }

    source = make_source(
        api_history=[
            history_row(
                "a", ago(days=40), **make_article("closed", journal_is_in_doaj=True)
            )
        ],
        api_live=[
            {"doi": doi, **make_article("closed", oa_locations=[{"endpoint_id": "e"}])}
            for doi in "ab"
        ],
        pub=[
            pub_row(doi, AS_OF, **make_article("gold", "2021", journal_is_oa=True))
            for doi in "ab"
        ],
        request_logs=[
            log_row(time, "a")
            for time in ("2023-12-31 10:00:00", "2024-01-30 10:00:00")
        ],
    )
    run.journal_reports_run(
        spark, source, target, as_of=ago(days=30), from_history=True
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(run, "sync_table", lambda *_: 1 / 0)
        run.journal_reports_run(spark, source, target, as_of=ago(days=1))
    run.journal_reports_run(spark, source, target, as_of=ago(days=1))
    for _ in range(2):
        run_stats_df = run.journal_reports_run(
            spark, source, target, as_of=AS_OF, load_first=True
        )
    # Row, insert, update and delete counts for each run. An empty report leaves its table unchanged.
    expected = {
        "sync_dois_by_journal_year_status": [(1, 1, 0, 0), (1, 0, 1, 0), (1, 1, 0, 1)],
        "oa_rates_by_journal_year": [(1, 1, 0, 0), (1, 0, 1, 0), (1, 1, 0, 1)],
        "sync_articles_by_journal_repo": [(0, 0, 0, 0), (1, 1, 0, 0), (1, 0, 0, 0)],
        "sync_journal_requests_by_month": [(1, 1, 0, 0), (1, 0, 0, 0), (2, 1, 0, 0)],
        "replace_oa_journal_years": [(0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 0, 0)],
        "replace_doaj_journal_years": [(1, 1, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)],
    }
    run_times = (ago(days=30), ago(days=1), AS_OF)
    assert row_multiset(run_stats_df) == row_multiset(
        (time, job, *counts)
        for job, runs in expected.items()
        for time, counts in zip(run_times, runs)
    )
    assert Store(spark, source, target).count_writes(run.journals.COUNTS) == 3


def test_failed_recovery_does_not_advance_watermark_and_resumes_from_snapshot(
    spark, make_source, target, monkeypatch
):
    malformed_row = pub_row("b", ago(days=90)) | {"response_jsonb": "[]"}
    source = make_source(
        pub=[pub_row("a", ago(days=90)), malformed_row], api_live=[{"doi": "a"}] * 2
    )
    store = Store(spark, source, target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(recovery.Export, "publish", lambda *_: 1 / 0)
        recovery.outage_recovery(spark, source, target, as_of=AS_OF)
    assert store.has(recovery.LIVE) and not store.has(changefiles.WATERMARK_TABLE)

    result_df = recovery.outage_recovery(spark, source, target, as_of=AS_OF)
    expected = [
        ("a", True, True, 1, 1, ago(days=90), ago(days=90)),
        ("b", False, True, 0, 0, None, ago(days=90)),
    ]
    assert row_multiset(result_df) == row_multiset(expected)
    assert row_multiset(store.read(recovery.QUARANTINE), "line") == row_multiset(["[]"])
    assert row_multiset(store.read(recovery.MANIFEST), "lines") == row_multiset([2])
    assert changefiles.feed_missed_changes(spark, source, target, as_of=AS_OF).isEmpty()


def test_queue_upkeep_rerun_reports_same_stage_metrics(spark, make_source, target):
    finished_row = {"queue_name": "pub_queue", "id": "a", "finished": ago(days=1)}
    queue_rows = [finished_row | {"started": ago(hours=age)} for age in (1, 9)]
    for _ in range(2):
        stages_df = queue_upkeep_run(
            spark, make_source(work_queues=queue_rows), target, as_of=AS_OF
        )
        metrics = row_multiset(
            stages_df.filter("interval_hours = 48"),
            "stage",
            "claimed",
            "released",
            "updated",
        )
        assert metrics == row_multiset(
            [("before", 2, 0, 0), ("unstuck", 1, 1, 1), ("maintained", 0, 1, 2)]
        )


def test_usage_and_unparsed_lines_are_filtered_by_client(spark, make_source, target):
    row = log_row("2024-01-20 12:00:00", "a")
    # These log lines are synthetic test data.
    lines = [
        row["line"],
        row["line"] + ' "email": "x" "email": "x"',
        'logthis: "email": "x"',
        'logthis: "email": "y"',
    ]
    source = make_source(request_logs=[row | {"line": line} for line in lines])
    usage_df = clients.client_usage_by_month(
        spark, source, target, as_of=AS_OF, client_email="x"
    )
    assert row_multiset(usage_df.drop("month")) == row_multiset([("x", 1, 1, 0, 1)])
    assert row_multiset(
        Store(spark, source, target).read(clients.UNPARSED_LINES), "line"
    ) == row_multiset([lines[2]])
