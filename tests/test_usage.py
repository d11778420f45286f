import os
from collections import Counter
from datetime import UTC, date, datetime
from functools import partial
from inspect import signature

import pytest

from greengold.cli import discover_jobs
from greengold.plans.usage import backfill, demand, logs
from greengold.sources.store import Store
from greengold.specs import load_sql
from greengold.streaming.requests import stream_requests
from tests.helpers import (
    AS_OF,
    ago,
    row_multiset,
    log_row,
    request_line,
    run_checks_concurrently,
    run_sql,
    write_text,
)

NOON = "2024-01-20 12:00:00"


def test_parses_valid_requests_and_quarantines_malformed_lines(
    spark, make_source, target
):
    valid_line = request_line(NOON, "a")
    # These malformed lines are synthetic test data.
    doi_by_line = {
        valid_line: "a",
        request_line(NOON, ""): "",
        valid_line.replace("7\t", "7  \t"): "a",
        valid_line + ' "doi": " B "': " B ",
        valid_line + ' "doi": "cut off': "a",
        valid_line + ' "doi": "c"': "c",
    }
    rejected_lines = [
        valid_line[2:],
        " " + valid_line,
        valid_line[:-2],
        valid_line.replace("12:00", "24:00"),
        valid_line.replace("01-20", "02-30"),
    ]
    ignored_lines = [
        valid_line.replace("logthis", "debug"),
        valid_line.replace("client.example", "clientXexample"),
        "",
    ]
    source = make_source(
        request_logs=[
            log_row(NOON, "") | {"line": line}
            for line in (*doi_by_line, *rejected_lines, *ignored_lines)
        ]
    )
    assert row_multiset(
        logs.parse_requests(spark, source, target, as_of=AS_OF), "doi"
    ) == row_multiset(doi_by_line.values())
    assert row_multiset(
        Store(spark, source, target).read(logs.UNPARSED_LINES), "line"
    ) == row_multiset(rejected_lines)


def test_reads_only_files_matching_either_archive_layout(spark, make_source, tmp_path):
    valid_paths = ["2019-08-16-23.tsv.gz", "dt=2019-08-17/2019-08-17-00.tsv.gz"]
    invalid_paths = [
        "2019-08-17-01.tsv.gz",
        "dt=2019-08-16/2019-08-16-01.tsv.gz",
        "dt=2019-08-18/2019-08-17-02.tsv.gz",
        "2019-08-16-24.tsv.gz",
        "2019-02-30-01.tsv.gz",
        "2019-08-16-22.tsv.gz.tmp",
    ]
    for path in valid_paths + invalid_paths:
        write_text(tmp_path / "logs" / path, "one\n\nthree\rstill three\n")
        os.utime(tmp_path / "logs" / path, (0, AS_OF.replace(tzinfo=UTC).timestamp()))
    hourly_rows = logs.hourly_log_coverage(
        spark, make_source(), archive=tmp_path
    ).collect()
    assert len(hourly_rows) == 48
    assert sorted(row[2:] for row in hourly_rows if row.num_lines) == [
        (f"logs/{path}", 3, AS_OF) for path in valid_paths
    ]


def test_daily_loads_are_atomic_and_idempotent(
    spark, make_source, target, tmp_path, monkeypatch
):
    def write_log_file(time, doi, corrupt_prefix=""):
        row = log_row(time, doi)
        write_text(tmp_path / row["file_path"], corrupt_prefix + row["line"])

    claim = {
        "queue_name": "log_retrieval_run",
        "id": "2024-01-21",
        "started": ago(days=1, minutes=59),
    }
    source = make_source(work_queues=[claim])
    store = Store(spark, source, target)
    for day in (20, 21, 29, 30):
        write_log_file(f"2024-01-{day} 01:00:00", f"day {day}")
    write_log_file("2024-01-22 01:00:00", "never loaded", corrupt_prefix="?")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "upsert", lambda *_: 1 / 0)
        backfill.load_request_days(spark, source, target, as_of=AS_OF, archive=tmp_path)
    assert not store.has(logs.BACKFILLED_REQUESTS)

    backfill.load_request_days(
        spark, source, target, archive=tmp_path, as_of=ago(days=1)
    )
    # This corrupt file would fail the run if an already loaded day were read again.
    (tmp_path / "logs/dt=2024-01-20/2024-01-20-02.tsv.gz").write_text("not gzip")
    backfill.load_request_days(spark, source, target, as_of=AS_OF, archive=tmp_path)
    loaded_df = backfill.load_request_days(
        spark, source, target, as_of=AS_OF, archive=tmp_path, day=date(2024, 1, 30)
    )
    expected = [
        ("day 20", ago(days=1)),
        ("day 21", AS_OF),
        ("day 29", AS_OF),
        ("day 30", AS_OF),
    ]
    assert row_multiset(loaded_df, "doi", "loaded_at") == row_multiset(expected)
    assert row_multiset(store.read(backfill.QUARANTINE), "day") == row_multiset(
        [date(2024, 1, 22)]
    )
    completed_loads_df = store.read(backfill.REQUEST_LOADS).filter("finished > started")
    assert row_multiset(completed_loads_df, "day(day)") == row_multiset(
        [20, 21, 29, 30]
    )
    audit_df = backfill.day_load_status(
        spark, source, target, as_of=AS_OF, request_table=logs.BACKFILLED_REQUESTS
    )
    audit_df = audit_df.filter("status = 'loaded'")
    assert row_multiset(audit_df, "day(day)") == row_multiset(
        [20, 21, 29]
    ), "the audit ends with the last settled day"


def test_reports_default_to_raw_logs_even_when_request_tables_exist(
    spark, make_source, target
):
    log_rows = [log_row(f"2024-01-{day} 12:00:00", "a") for day in (10, 20, 20, 30)]
    source = make_source(
        request_logs=log_rows,
        api_live=[{"doi": "a", "journal_issn_l": "j", "oa_status": "closed"}],
    )
    report_jobs = {
        name: job
        for name, job in discover_jobs().items()
        if "request_table" in signature(job).parameters
    }

    def run_report(job):
        return row_multiset(
            job(
                spark,
                source,
                target,
                **{"as_of": AS_OF} if "as_of" in signature(job).parameters else {},
            )
        )

    def run_all_reports():
        futures = run_checks_concurrently(
            {name: partial(run_report, job) for name, job in report_jobs.items()}
        )
        return {name: future.result() for name, future in futures.items()}

    expected = run_all_reports()
    assert len(expected) >= 9 and expected[
        "sync_journal_requests_by_month"
    ] == row_multiset([(date(2024, 1, 1), "j", 4)])
    backfill.load_request_days(
        spark, source, target, as_of=AS_OF, day=date(2024, 1, 10)
    )
    assert run_all_reports() == expected
    frequent_dois_df = demand.frequent_requested_dois(
        spark, source, target, request_table=logs.BACKFILLED_REQUESTS
    )
    assert row_multiset(frequent_dois_df) == row_multiset([("a", 1, 1)])
    backfill.load_request_days(spark, source, target, as_of=AS_OF)
    assert run_all_reports() == expected
    stream_requests(spark, source, target, client_email="nobody@client.example")
    assert run_all_reports() == expected


def test_report_accepts_custom_archive_and_client_email(spark, make_source, tmp_path):
    row = log_row(NOON, "a")
    client_email = "other@client.example"
    other_client_line = request_line(NOON, "b").replace(logs.CLIENT_EMAIL, client_email)
    write_text(tmp_path / row["file_path"], f"{row['line']}\n{other_client_line}")
    frequent_dois_df = demand.frequent_requested_dois(
        spark, make_source(), archive=tmp_path, client_email=client_email
    )
    assert row_multiset(frequent_dois_df) == row_multiset([("b", 1, 1)])
    with pytest.raises(LookupError, match="no table called"):
        demand.frequent_requested_dois(
            spark, make_source(), request_table=logs.STREAMED_REQUESTS
        )


@pytest.mark.parametrize(
    ("as_of", "gaps"),
    [(datetime(2019, 1, 5), [(2, True), (3, False)]), (datetime(2019, 1, 1), [])],
)
def test_gap_detection_ends_two_days_before_run_date(spark, make_source, as_of, gaps):
    row_in_first_day_file = log_row("2019-01-02 00:00:00", "a") | {
        "file_path": "logs/2019-01-01-23.tsv.gz"
    }
    source = make_source(request_logs=[row_in_first_day_file])
    assert row_multiset(
        backfill.missing_request_days(spark, source, as_of=as_of),
        "day(day)",
        "is_earliest",
    ) == row_multiset(gaps)


@pytest.fixture(scope="module")
def all_requests(any_source):
    return [
        (day, doi.lower())
        for day, _, doi in run_sql(load_sql("parse_requests"), any_source)[1]
    ]


def test_approx_distinct_doi_counts_are_within_five_percent(
    spark, any_source, all_requests
):
    dois_by_period = {}
    for day, doi in all_requests:
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            dois_by_period.setdefault(period, []).append(doi)
    estimates = demand.approx_requested_dois(spark, any_source).collect()
    assert row_multiset(row[:3] for row in estimates) == row_multiset(
        (*period, len(dois)) for period, dois in dois_by_period.items()
    )
    for row in estimates:
        assert row.approx_dois == pytest.approx(
            len(set(dois_by_period[row[:2]])), rel=0.05
        )


def test_finds_all_frequent_dois_with_counts_within_error_bound(
    spark, any_source, all_requests
):
    counts = Counter(doi for _, doi in all_requests)
    total = len(all_requests)
    estimates = demand.frequent_requested_dois(spark, any_source).collect()
    assert {doi for doi, count in counts.items() if count >= 0.002 * total} <= {
        row.doi for row in estimates
    }
    for doi, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[doi] >= 0.001 * total >= abs(estimate - counts[doi])


def test_sketches_count_empty_doi_and_return_no_rows_for_empty_input(
    spark, make_source
):
    source = make_source(request_logs=[log_row(NOON, doi) for doi in ("", "A", "a")])
    assert row_multiset(
        demand.approx_requested_dois(spark, source), "approx_dois"
    ) == row_multiset([2, 2, 2])
    assert row_multiset(demand.frequent_requested_dois(spark, source)) == row_multiset(
        [("", 1, 3), ("a", 2, 3)]
    )
    source = make_source()
    assert demand.approx_requested_dois(spark, source).collect() == []
    assert demand.frequent_requested_dois(spark, source).collect() == []
