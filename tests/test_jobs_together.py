"""Test that two days of loads, feeds and reports on a shared target match in forward and reverse job order."""

from datetime import date

import pytest

from greengold.cli import discover_jobs
from greengold.plans.reports.journals import COUNTS
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, log_row, pub_row, history_row

JOURNAL = {"journal_issn_l": "j", "year": "2020"}
JANUARY = date(2024, 1, 1)

# Job name -> (columns to compare, expected rows on day 1, expected rows on day 2)
EXPECTED = {
    "warehouse_ingest": (
        ["doi", "oa_status"],
        [("a", "green"), ("b", "closed")],
        [("a", "green"), ("b", "gold"), ("c", "closed")],
    ),
    "incremental_journal_counts": (
        ["oa_status", "old_dois", "new_dois"],
        [("closed", 2, 1), ("green", 0, 1)],
        [("gold", 0, 1)],
    ),
    "warehouse_history_merge": (["doi"], "aab", "aabbc"),
    "export_daily_changefile": (["get_json_object(line, '$.doi')"], "a", "bc"),
    "export_weekly_changefile": (["get_json_object(line, '$.doi')"], "a", "abc"),
    "sync_journal_requests_by_month": (["*"], [(JANUARY, "j", 3)], [(JANUARY, "j", 3)]),
    "load_request_days": (["day(day)"], [29], [29, 30]),
}


@pytest.mark.parametrize("order", [list, reversed])
def test_daily_runs_on_shared_target_match_in_either_job_order(
    spark, make_source, target, order
):
    base_tables = {
        "api_live": [{"doi": doi, "oa_status": "closed", **JOURNAL} for doi in "ab"],
        "api_history": [
            history_row(doi, ago(days=40), oa_status="closed") for doi in "ab"
        ],
        "request_logs": [
            log_row(f"2024-01-{day} 00:00:00", "a") for day in (29, 30, 31)
        ],
    }
    changes = [
        ("a", ago(hours=1), "green"),
        ("b", ago(hours=-5), "gold"),
        ("c", ago(hours=-5), "closed"),
    ]
    for day, as_of in enumerate([AS_OF, ago(days=-1)]):
        pub = [
            pub_row(doi, time, oa_status=status, **JOURNAL)
            for doi, time, status in changes
            if time <= as_of
        ]
        source = make_source(pub=pub, **base_tables)
        for name, (columns, *expected_rows) in order(EXPECTED.items()):
            assert row_multiset(
                discover_jobs()[name](spark, source, target, as_of=as_of), *columns
            ) == row_multiset(expected_rows[day]), name
    store = Store(spark, source, target)
    assert row_multiset(store.read(COUNTS), "oa_status", "num_dois") == row_multiset(
        [("green", 1), ("gold", 1), ("closed", 1)]
    )
    assert row_multiset(
        store.read("weekly_change_stats"), "num_changed", "num_new_dois"
    ) == row_multiset([(1, 0), (3, 1)])
