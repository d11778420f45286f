from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from greengold.plans.models.forecast import forecast_daily_requests
from greengold.plans.models.predictions import (
    predict_pdf_validity,
    predict_refresh_change,
)
from greengold.plans.models.publisher_discovery import discover_publisher_groups
from greengold.specs import load_sql
from tests.helpers import AS_OF, ago, row_multiset, log_row, run_sql


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = pd.Series(labels)
    assert min(is_positive.sum(), (~is_positive).sum()) > 100
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_pdf_model_beats_per_host_baseline_on_holdout(spark, data_dir):
    source = data_dir / "sf0.1"
    baseline_sql = """
        SELECT split_part(url, '/', 3), avg(is_pdf::INTEGER) FROM pdf_url
        WHERE last_checked < '2024-01-01' AND is_pdf IS NOT NULL GROUP BY ROLLUP (1)
    """
    pdf_rates = dict(run_sql(baseline_sql, source)[1])
    urls, labels, scores = zip(
        *predict_pdf_validity(spark, source).dropna(subset="is_pdf").collect()
    )
    baseline_scores = [
        pdf_rates.get(url.split("/")[2], pdf_rates[None]) for url in urls
    ]
    assert area_under_curve(scores, labels) > area_under_curve(baseline_scores, labels)


def test_refresh_model_beats_per_status_baseline_on_holdout(spark, data_dir):
    source = data_dir / "sf0.1"
    baseline_sql = """
        SELECT oa_status_before, avg((oa_status_before != oa_status_after)::INTEGER) FROM pub_refresh_result
        WHERE refresh_time < '2024-01-24' GROUP BY 1
    """
    change_rates = dict(run_sql(baseline_sql, source)[1])
    predictions = predict_refresh_change(spark, source).collect()
    holdout_sql = """
        SELECT id, refresh_time, oa_status_before, bool_or(oa_status_before != oa_status_after) FROM pub_refresh_result
        WHERE refresh_time >= '2024-01-24' AND COLUMNS(*) IS NOT NULL GROUP BY ALL
    """
    assert row_multiset(row[:4] for row in predictions) == row_multiset(
        run_sql(holdout_sql, source)[1]
    )
    _, _, statuses, labels, scores = zip(*predictions)
    assert area_under_curve(scores, labels) > area_under_curve(
        [change_rates[status] for status in statuses], labels
    )


def test_edge_case_urls_are_scored_once_and_training_urls_are_excluded(
    spark, make_source
):
    def make_url_row(url, is_pdf=None, last_checked=None):
        return {"url": url, "is_pdf": is_pdf, "last_checked": last_checked}

    host_labels = {"good": True, "bad": False}
    training_rows = [
        make_url_row(f"https://{host}.example/{n}", host_labels[host], ago(days=31))
        for host in host_labels
        for n in range(9)
    ]
    edge_case_rows = [
        make_url_row("https://good.example/0", False, AS_OF),
        make_url_row("https://good.example/new", None, ago(days=31)),
        make_url_row("https://bad.example/new", False, ago(days=30)),
        make_url_row("https://bad.example/new", True),
        make_url_row("no link"),
        make_url_row(""),
    ]
    predictions = sorted(
        predict_pdf_validity(
            spark, make_source(pdf_url=training_rows + edge_case_rows)
        ).collect()
    )
    expected = [
        ("", None),
        ("https://bad.example/new", True),
        ("https://good.example/new", None),
        ("no link", None),
    ]
    assert [row[:2] for row in predictions] == expected
    unknown_score, bad_score, good_score, _ = (row.probability for row in predictions)
    assert 0 < bad_score < unknown_score < good_score < 1


def test_scores_ignore_holdout_labels_and_match_saved_model(
    spark, data_dir, make_source, target
):
    def score_urls(url_rows, *args, **options):
        predictions = predict_pdf_validity(
            spark, make_source(pdf_url=url_rows), *args, as_of=AS_OF, **options
        )
        return dict(predictions.drop("is_pdf").collect())

    url_rows = pq.read_table(data_dir / "sf0.01" / "pdf_url.parquet").to_pylist()
    scores = score_urls(url_rows, target)
    flipped_rows = [
        (
            row | {"is_pdf": not row["is_pdf"], "last_checked": AS_OF}
            if row["url"] in scores
            else row
        )
        for row in url_rows
    ]
    assert score_urls(flipped_rows) == pytest.approx(scores, abs=1e-12)
    model_path = f"{target}/models/pdf_validity_2024-01-31T000000"
    assert score_urls([{"url": url} for url in scores], model=model_path) == scores


@pytest.mark.parametrize("examples", [0, 5])
def test_edge_case_refreshes_are_scored_without_positive_training_examples(
    spark, make_source, examples
):
    refresh = {"id": "a", "oa_status_before": "gold", "oa_status_after": "gold"}
    refreshes = [
        refresh | {"refresh_time": ago(days=8 + days)} for days in range(examples)
    ]
    refreshes += [
        refresh | {"id": doi, "refresh_time": AS_OF}
        for doi in ("a", "a", "unknown", None)
    ]
    articles = [{"doi": "a", "year": "n.d."}, {"doi": "a", "year": "-2147483648"}]
    predictions = predict_refresh_change(
        spark, make_source(pub_refresh_result=refreshes, api_live=articles)
    ).collect()
    assert sorted(row.id for row in predictions) == ["a", "unknown"]
    assert all(0 < row.probability <= 0.5 for row in predictions)


def test_forecast_ignores_spikes_missing_days_and_holdout_week(spark, make_source):
    days = [datetime(2023, 12, 27) + timedelta(days=offset) for offset in range(35)]
    counts = {day: 4 if day.weekday() > 4 else 10 for day in days}
    counts |= {days[3]: 90, days[8]: 0, days[15]: 0, days[30]: 70}
    logs = [
        log_row(str(day), "a") for day, count in counts.items() for _ in range(count)
    ]
    expected = [
        (day.date(), counts[day], 4 if day.weekday() > 4 else 10) for day in days[28:]
    ]
    assert row_multiset(
        forecast_daily_requests(spark, make_source(request_logs=logs))
    ) == row_multiset(expected)


def test_publisher_names_are_grouped_by_each_matching_signal(spark, make_source):
    # (publisher name, ID used as DOI prefix and journal, article count, expected group)
    cases = [
        ("Elsevier BV", 1, 9, None),
        ("Pergamon", 1, 2, "Elsevier"),
        ("Elsevir", 2, 1, "Elsevier"),
        ("mdpi_Basel", 3, 1, "MDPI AG"),
        ("Éditions Harbourlight", 4, 5, "Éditions Harbourlight"),
        ("HARBOURLIGHT PRESS, Ltd.", 5, 2, "Éditions Harbourlight"),
        ("Harborlight", 6, 1, "Éditions Harbourlight"),
        ("Society of Tides", 7, 3, "Society of Tides"),
        ("Society of Mosses", 8, 1, "Society of Mosses"),
        ("Universität Vumdrel", 11, 2, "Universität Vumdrel"),
        ("Universität Vumdrak", 12, 1, "Universität Vumdrak"),
        ("", 9, 1, ""),
        ("Press", 10, 1, "Press"),
        (None, 1, 1, None),
    ]
    articles = [
        {"publisher": name, "doi": f"10.{prefix}/x", "journal_issn_l": str(prefix)}
        for name, prefix, count, _ in cases
        for _ in range(count)
    ]
    proposals = discover_publisher_groups(spark, make_source(api_live=articles))
    assert row_multiset(proposals, "publisher", "proposed_group") == row_multiset(
        (row[0], row[3]) for row in cases if row[3] is not None
    )


def test_each_unmatched_publisher_gets_one_proposal(spark, any_source):
    unmatched_sql = f"SELECT publisher, num_articles FROM ({load_sql('publisher_groups')}) WHERE report_group IS NULL"
    proposals = discover_publisher_groups(spark, any_source).where(
        "proposed_group IS NOT NULL"
    )
    assert row_multiset(proposals, "publisher", "num_articles") == row_multiset(
        run_sql(unmatched_sql, any_source)[1]
    )
