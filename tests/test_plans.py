"""Test the physical plan properties that the jobs rely on to scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from greengold.cli import discover_jobs
from greengold.operators.articles import filter_valid_documents
from greengold.operators.joins import BROADCAST_LIMIT_CONF, lookup_join, anti_join
from greengold.operators.merge import assert_primary_key
from greengold.plans.feeds.changefiles import changed_within
from greengold.plans.reports.journals import COUNT_KEY, compute_journal_counts
from greengold.plans.reports.repositories import articles_by_journal_repo
from greengold.plans.usage.demand import statuses_by_second
from greengold.plans.warehouse import history
from greengold.plans.warehouse.loads import (
    parse_recent_updates,
    warehouse_history_merge,
)
from greengold.session import get_shuffle_partitions
from greengold.sources import text_files
from greengold.sources.dumps import read_dumps
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, physical_plan, history_row, write_dump


@pytest.fixture
def store(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    return Store(spark, data_dir / "sf0.001")


def fields_read(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", physical_plan(df)))
        )
    )


def test_journal_counts_read_three_columns_and_shuffle_once(store):
    counts_df = assert_primary_key(
        compute_journal_counts(store.read("api_live"), AS_OF), COUNT_KEY
    )
    assert fields_read(counts_df) == {"journal_issn_l", "year", "oa_status"}
    assert physical_plan(counts_df).count("Exchange") == 1


def test_reports_prune_nested_location_fields(spark, store):
    common_fields = {"doi", "oa_locations", "endpoint_id"}
    assert fields_read(
        articles_by_journal_repo(store.read("api_live"))
    ) == common_fields | {"journal_issn_l"}
    assert fields_read(
        discover_jobs()["repository_contribution"](spark, store.source)
    ) == common_fields | {"is_best"}
    quantiles_df = discover_jobs()["approx_embargo_quantiles"](spark, store.source)
    assert fields_read(quantiles_df) == {
        "publisher",
        "published_date",
        "oa_locations",
        "host_type",
        "oa_date",
    }


def test_lookback_filters_are_pushed_down(store):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]",
        physical_plan(store.read("pub").where(changed_within(AS_OF, 9))),
    )
    assert "GreaterThanOrEqual(last_changed_date,2024-01-22T00:00)" in pushed_filters
    assert "LessThanOrEqual(last_changed_date,2024-01-31T00:00)" in pushed_filters


def test_history_queries_prune_partitions_and_json_column(
    spark, make_source, target, settings
):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    source = make_source(
        api_history=[
            history_row("a", ago(days=days), json_data="{}") for days in (1, 1, 30)
        ]
    )
    warehouse_history_merge(spark, source, target, as_of=AS_OF)
    versions = history.read_versions(Store(spark, source, target))
    cases = [
        (">= 20240124", history.compute_change_stats(versions, AS_OF)),
        (
            "<= 20240120",
            history.daily_status_counts(versions, date(2024, 1, 1), date(2024, 1, 20)),
        ),
        ("= 0", history.oa_status_periods(spark, source, target)),
        ("= 0", statuses_by_second(versions)),
    ]
    for partition_filter, df in cases:
        assert partition_filter in " ".join(
            re.findall(r"PartitionFilters: \[(.*?)\]", physical_plan(df))
        )
        assert "json_data" not in fields_read(df)
        assert physical_plan(df).count("FileScan") <= 2


def test_filtering_articles_does_not_reparse_json(store):
    parsed_df = parse_recent_updates(store.read("pub"), AS_OF)
    filtered_df = filter_valid_documents(parsed_df).where("doi IS NOT NULL AND is_oa")
    assert (
        physical_plan(filtered_df).count("from_json(")
        == physical_plan(parsed_df).count("from_json(")
        == 2
    )


def test_top_n_limit_is_applied_before_shuffle(spark, store):
    ranked_df = discover_jobs()["top_requested_closed_articles"](spark, store.source)
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan(ranked_df))


@pytest.mark.parametrize(
    "name",
    [
        "match_journals",
        "directory_flag_audit",
        "pmc_article_versions",
        "parse_article_locations",
        "day_load_status",
        "oa_status_periods",
        "oa_status_at_request_time",
        "repository_overlap",
        "forecast_daily_requests",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, store, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas|Arrow",
        physical_plan(discover_jobs()[name](spark, store.source)),
    )


def test_only_large_gzip_files_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "LARGE_GZIP_BYTES", 500)
    write_dump(tmp_path, AS_OF, [str(i) for i in range(1000)])
    write_dump(tmp_path, ago(days=1), ["small"] * 10)
    lines_df = read_dumps(spark.read, tmp_path).withColumn(
        "task", F.spark_partition_id()
    )
    small_stats, large_stats = sorted(
        lines_df.groupBy("dump_time")
        .agg(F.count("*"), F.count_distinct("task"))
        .collect()
    )
    assert (small_stats[1:], large_stats[1:]) == (
        (10, 1),
        (1000, get_shuffle_partitions(spark)),
    )


@pytest.fixture
def skewed(spark, settings):
    """Disable broadcast joins and return a DataFrame in which a third of the rows share one key."""
    settings(
        {
            BROADCAST_LIMIT_CONF: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id < 10000, 0, id) AS key", "sha1(string(id)) AS text"
    )


def splits_skewed_partition(joined_df) -> bool:
    aggregated_df = joined_df.groupBy("key").agg(F.expr("max(hash(*))"))
    aggregated_df.collect()
    return "skew=true" in physical_plan(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(skewed, how):
    lookup_df = skewed.where("key < 20000").groupBy("key").count()
    assert splits_skewed_partition(lookup_join(skewed, lookup_df, ["key"], how))
    assert not splits_skewed_partition(skewed.join(lookup_df, "key", how))


def test_anti_join_splits_skewed_partition_above_broadcast_limit(skewed):
    assert splits_skewed_partition(
        anti_join(skewed, skewed.where("key < 20000"), ["key"])
    )
