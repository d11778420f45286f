from pathlib import Path

import pytest

from greengold.plans.health import outcomes, queues, run, scrapes
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, pub_row


def test_http_403_counts_as_error_only_in_endpoint_metrics(spark, make_source):
    errors = [None, "", "retry\nstatus code=403", "timeout"]
    pages = [{"error": error, "scrape_updated": ago(hours=-1)} for error in errors]
    source = make_source(
        page_new=[*pages, {"error": "too early", "scrape_updated": ago(hours=8)}]
    )
    assert row_multiset(scrapes.log_green_scrape_rate(spark, source)) == row_multiset(
        [(AS_OF, 0.5, 0.125, 0.125)]
    )
    assert row_multiset(
        scrapes.log_green_scrape_by_endpoint(spark, source)
    ) == row_multiset([(AS_OF, None, 0.5, 0.25, 0.25)])


def test_zero_counts_are_dropped_from_breakdowns_but_kept_per_publisher(
    spark, make_source
):
    scraped_article = pub_row("a", AS_OF, publisher="Wiley", oa_status="gold") | {
        "scrape_updated": ago(days=5)
    }
    source = make_source(
        pub=[scraped_article], page_new=[{"scrape_updated": ago(hours=2)}]
    )
    assert row_multiset(
        scrapes.log_green_scrape_breakdown(spark, source), "interval_hours"
    ) == row_multiset([8] * 4)
    publisher_counts = scrapes.log_hybrid_status_by_publisher(spark, source)
    assert row_multiset(publisher_counts, "interval_hours", "count") == row_multiset(
        [(24, 0), (72, 0), (168, 1), (336, 1)]
    )


def test_claimed_article_counts_as_changed_but_not_updated(spark, make_source):
    queue_row = {
        "queue_name": "pub_queue",
        "id": "a",
        "started": AS_OF,
        "finished": ago(hours=1),
    }
    source = make_source(
        pub=[pub_row("a", ago(hours=2))], work_queues=[queue_row, queue_row]
    )
    assert row_multiset(
        outcomes.log_volatility(spark, source).drop("time")
    ) == row_multiset([(2, 0, 0), (48, 0, 2)])


def test_volatility_optionally_includes_released_claims(spark, make_source, target):
    queue_row = {
        "queue_name": "pub_queue",
        "id": "a",
        "started": ago(hours=9),
        "finished": ago(hours=10),
    }
    source = make_source(work_queues=[queue_row])
    queues.unstick_queues(spark, source, target, as_of=AS_OF)
    assert row_multiset(
        outcomes.log_volatility(spark, source, target, as_of=ago(hours=1)), "updated"
    ) == row_multiset([0, 0])
    after_release_df = outcomes.log_volatility(
        spark, source, target, as_of=AS_OF, after_releases=True
    )
    assert row_multiset(after_release_df, "updated") == row_multiset([0, 1])


def test_stale_claim_is_released_once(spark, make_source, target):
    claims = [
        ("pub_queue", ago(hours=8)),
        ("pub_queue", ago(hours=8, microseconds=1)),
        ("endpoint", ago(days=9)),
    ]
    source = make_source(
        work_queues=[
            {"queue_name": name, "id": "a", "started": started}
            for name, started in claims
        ]
    )
    first_run_df = queues.unstick_queues(spark, source, target, as_of=AS_OF)
    assert row_multiset(first_run_df, "started", "released") == row_multiset(
        [(ago(hours=8), False), (None, True), (ago(days=9), False)]
    )
    for _ in range(2):
        rerun_df = queues.unstick_queues(spark, source, target, as_of=AS_OF)
    assert row_multiset(rerun_df, "started", "released") == row_multiset(
        [(ago(hours=8), False), (None, False), (ago(days=9), False)]
    )
    make_source(work_queues=[{"queue_name": "pub_queue", "id": "a", "started": AS_OF}])
    assert row_multiset(
        queues.unstick_queues(spark, source, target, as_of=ago(days=-1)), "released"
    ) == row_multiset([True])


def test_job_failure_is_isolated_and_rerun_is_idempotent(spark, make_source, target):
    proxy_stats = {
        "download_id": 1,
        "feed": "proxy_stats",
        "fetched_at": AS_OF,
        "body": '{"results": [{"clean": 25}]}',
    }
    source = make_source(saved_downloads=[proxy_stats])
    Path(source, "pdf_url.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(ExceptionGroup, match="failed: log_pdf_validity"):
        run.health_metrics_run(spark, source, target, as_of=AS_OF)
    store = Store(spark, source, target)
    assert store.has("volatility") and not store.has("pdf_validity")

    make_source(saved_downloads=[proxy_stats], pdf_url=[{"url": "u"}])
    assert run.health_metrics_run(spark, source, target, as_of=AS_OF).count() == len(
        run.HEALTH_JOBS
    )
    assert row_multiset(store.read("pdf_validity")) == row_multiset(
        [(AS_OF, 1, 1, 1, 1, 1, 0)]
    )
    assert row_multiset(
        store.read("proxy_request_rate"), "requests_per_hr"
    ) == row_multiset([2])
    assert (
        store.read("volatility").count(),
        store.read("queue_throughput").count(),
    ) == (2, 4)
