from pathlib import Path

import pytest

from greengold.plans.reports import guards, journals, publishers, status
from greengold.plans.warehouse.loads import warehouse_ingest
from greengold.sources.sinks import TooFewRowsError
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, pub_row, run_sql


def article(doi, journal="j", year="2020", oa_status="gold", **extra_fields):
    return {
        "doi": doi,
        "journal_issn_l": journal,
        "year": year,
        "oa_status": oa_status,
        **extra_fields,
    }


def test_counts_and_rates_are_updated_atomically(spark, make_source, target):
    invalid_year_rows = [
        article("x", year=year)
        for year in ("2025", " 2020", "2020\n", "٢٠٢٠", "02020", "", None)
    ]
    source = make_source(
        api_live=[
            article("a"),
            article("a"),
            article(None, oa_status="closed"),
            *invalid_year_rows,
        ]
    )
    journals.sync_dois_by_journal_year_status(spark, source, target, as_of=ago(days=1))
    make_source(api_live=[article("b", journal="k")])
    store = Store(spark, source, target)
    with pytest.raises(TooFewRowsError):
        journals.sync_dois_by_journal_year_status(
            spark, source, target, as_of=AS_OF, min_rows=2
        )
    assert row_multiset(store.read(journals.COUNTS)) == row_multiset(
        [("j", "2020", "gold", 2), ("j", "2020", "closed", 1)]
    )
    assert row_multiset(store.read(journals.RATES)) == row_multiset(
        [("j", "2020", 3, 2, 2 / 3)]
    )
    synced_df = journals.sync_dois_by_journal_year_status(
        spark, source, target, as_of=AS_OF
    )
    assert row_multiset(synced_df) == row_multiset([("k", "2020", "gold", 1)])
    assert row_multiset(store.read(journals.RATES)) == row_multiset(
        [("k", "2020", 1, 1, 1.0)]
    )


def test_incremental_counts_apply_each_load_and_match_full_recompute(
    spark, make_source, target
):
    fields = {"journal_issn_l": "j", "year": 2020}
    pub_rows = [
        pub_row("a", ago(days=3), oa_status="green", **fields),
        pub_row("c", AS_OF, oa_status="gold", **fields),
    ]
    source = make_source(
        pub=pub_rows, api_live=[article("a", oa_status="closed"), article("b")]
    )
    expected = {
        ago(days=3): [("closed", 1, 0, "delete"), ("green", 0, 1, "insert")],
        AS_OF: [("gold", 1, 2, "update")],
    }
    for as_of, expected_changes in expected.items():
        warehouse_ingest(spark, source, target, as_of=as_of)
        for _ in range(2):
            changes_df = journals.incremental_journal_counts(
                spark, source, target, as_of=as_of
            )
        assert row_multiset(changes_df.drop("issn_l", "year")) == row_multiset(
            expected_changes
        )
    store = Store(spark, source, target)
    assert row_multiset(store.read(journals.COUNTS)) == row_multiset(
        journals.compute_journal_counts(store.read("api_live"), AS_OF)
    )


def test_oa_start_year_refresh_diffs_against_stored_values(spark, make_source, target):
    def run_refresh(as_of, **years):
        source = make_source(
            api_live=[
                article("a", issn_l, year, journal_is_oa=True)
                for issn_l, year in years.items()
            ]
        )
        return journals.refresh_journal_oa_start_year(
            spark, source, target, as_of=as_of
        ).drop("update_time")

    run_refresh(ago(days=1), a="2010", b="2011", c="n.d.", e="2001")
    expected_changes = [
        ("b", 2011, 2012),
        ("d", None, 2015),
        ("e", 2001, None),
        ("XXXX-XXXX", None, None),
    ]
    for _ in range(2):
        assert row_multiset(
            run_refresh(AS_OF, a="2010", b="2012", d="2015")
        ) == row_multiset(expected_changes)


def test_rerun_overwrites_only_its_own_status_counts(spark, make_source, target):
    for as_of, num_articles in ((ago(days=1), 1), (AS_OF, 2), (AS_OF, 3)):
        source = make_source(api_live=[article("a")] * num_articles)
        status.log_articles_by_status(spark, source, target, as_of=as_of)
    status_counts_df = Store(spark, source, target).read("articles_by_status")
    assert row_multiset(status_counts_df) == row_multiset(
        [("gold", ago(days=1), 1), ("gold", AS_OF, 3)]
    )


def test_publisher_grouping_rules(spark, make_source):
    expected = [
        ("Taylor & Francis", "Taylor & Francis", "other"),
        ("francis and TAYLOR", "Taylor & Francis", "Taylor & Francis"),
        ("Informa UK", "Taylor & Francis", "Taylor & Francis"),
        ("Informatics Ltd", None, "other"),
        ("SAGE Publications\n", "SAGE", "SAGE"),
        ("Message Publications", None, "other"),
        ("Springer Wiley", "Wiley", "Wiley"),
        ("Springerüd", "Springer", "other"),
        ("Elsevier_BV", None, "other"),
        ("Oxford  University Press", None, "other"),
        ("mdpi", None, "other"),
        ("MDPI", "MDPI AG", "other"),
        ("Conference (ieee)", "IEEE", "other"),
    ]
    groups_df = publishers.publisher_groups(
        spark, make_source(api_live=[{"publisher": row[0]} for row in expected])
    )
    assert row_multiset(
        groups_df, "publisher", "report_group", "scrape_group"
    ) == row_multiset(expected)


def test_corrupt_input_does_not_abort_other_row_count_checks(
    spark, make_source, monkeypatch
):
    source = make_source(api_live=[article("a", journal_is_oa=True)])
    Path(source, "request_logs.parquet").write_text("made up for the test: not Parquet")
    monkeypatch.setitem(guards.PRODUCTION_MIN_ROWS, "replace_oa_journal_years", 1)
    checks = {
        row.job: (row.num_rows, row.passed)
        for row in guards.size_guard_check(spark, source).collect()
    }
    assert checks["sync_journal_requests_by_month"] == (None, False)
    assert checks["sync_dois_by_journal_year_status"] == (1, False)
    assert checks["replace_oa_journal_years"] == (1, True)


def test_embargo_quantile_rank_error_is_within_one_percent(spark, any_source):
    query = """
        SELECT publisher, list(delay) FROM (
            SELECT publisher, list_min([c.oa_date FOR c IN oa_locations IF c.host_type = 'repository'])
                - published_date AS delay
            FROM api_live
        )
        WHERE publisher IS NOT NULL AND delay IS NOT NULL
        GROUP BY publisher
    """
    delays = dict(run_sql(query, any_source)[1])
    estimates = publishers.approx_embargo_quantiles(spark, any_source).collect()
    assert {row.publisher: row.num_articles for row in estimates} == {
        name: len(values) for name, values in delays.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.median_days), (0.9, row.p90_days)):
            assert estimate in delays[row.publisher]
            assert (
                sum(delay < estimate for delay in delays[row.publisher])
                <= (quantile + 0.01) * row.num_articles
            )
            assert (
                sum(delay <= estimate for delay in delays[row.publisher])
                >= (quantile - 0.01) * row.num_articles
            )
