"""Publisher-level reports.

Articles are pre-aggregated by raw publisher name, so the grouping rules run once per name instead of per article.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.publishers import (
    OTHER_GROUP,
    SCRAPE_RULES,
    report_group,
    scrape_group,
)
from greengold.functions.text import null_as_text
from greengold.functions.times import DEFAULT_AS_OF, timestamp_lit, needs_run_time
from greengold.operators.balance import with_column_evaluated_once
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.sinks import upsert_table
from greengold.sources.store import Store

# Accuracy for percentile_approx. The rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2_000


@needs_run_time
def log_articles_by_publisher_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record article counts per status for twenty large publisher groups. A rerun overwrites its own counts."""
    store = Store(spark, source, target)
    counts_by_name = (
        store.read(LIVE)
        .select("publisher", "oa_status")
        .dropna()
        .groupBy("publisher", "oa_status")
        .count()
    )
    counts = (
        with_column_evaluated_once(
            counts_by_name, "publisher", report_group("publisher")
        )
        .filter("publisher IS NOT NULL")
        .groupBy(timestamp_lit(as_of).alias("time"), "publisher", "oa_status")
        .agg(F.expr("sum(count) AS num_articles"))
    )
    time_series = upsert_table(
        store,
        "articles_by_publisher_status",
        counts,
        ["time", "publisher", "oa_status"],
        as_of,
    )
    return time_series.filter(F.col("time") == timestamp_lit(as_of))


def publisher_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Map each publisher name to its report group and scrape metrics group, and flag mismatches."""
    by_publisher = (
        Store(spark, source, target)
        .read(LIVE)
        .filter("publisher IS NOT NULL")
        .groupBy("publisher")
    )
    mappings = by_publisher.agg(F.expr("count(*) AS num_articles")).withColumns(
        {
            "report_group": report_group("publisher"),
            "scrape_group": F.coalesce(scrape_group("publisher"), F.lit(OTHER_GROUP)),
        }
    )
    report_col = F.col("report_group")
    expected_group = F.when(
        report_col.isin([rule.group for rule in SCRAPE_RULES]), report_col
    ).otherwise(OTHER_GROUP)
    return mappings.withColumn("disagree", expected_group != F.col("scrape_group"))


def oa_share_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the open-access and licensed shares by publisher group and year, with subtotals and a grand total."""
    articles = Store(spark, source, target).read(LIVE)
    counts_by_name = articles.groupBy(
        "publisher", null_as_text("year").alias("year")
    ).agg(
        F.expr("count(*) AS articles"),
        F.expr("count_if(is_oa) AS open"),
        F.expr("count(best_oa_location.license) AS licensed"),
    )
    return (
        counts_by_name.withColumn(
            "publisher", F.coalesce(report_group("publisher"), F.lit(OTHER_GROUP))
        )
        .cube("publisher", "year")
        .agg(
            F.expr(
                "array('publisher_year', 'publisher', 'year', 'total')[int(grouping_id())] AS level"
            ),
            F.expr("sum(articles) AS num_articles"),
            F.expr("sum(open) / sum(articles) AS oa_share"),
            F.expr("sum(licensed) / sum(articles) AS license_share"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def approx_embargo_quantiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each publisher's median and p90 days from publication to open access in a repository."""
    # Reference the two fields separately so that nested column pruning skips the other location fields.
    repository_date_sql = "(host, day) -> IF(host = 'repository', day, NULL)"
    oa_dates_sql = (
        f"zip_with(oa_locations.host_type, oa_locations.oa_date, {repository_date_sql})"
    )
    embargo_days = F.expr(f"datediff(array_min({oa_dates_sql}), published_date)")
    articles = (
        Store(spark, source, target)
        .read(LIVE)
        .dropna(subset=["publisher", "published_date"])
    )
    return (
        articles.select("publisher", embargo_days.alias("delay"))
        .groupBy("publisher")
        .agg(
            F.expr("count(delay) AS num_articles"),
            F.expr(
                f"percentile_approx(delay, array(0.5, 0.9), {_QUANTILE_ACCURACY}) AS days"
            ),
        )
        .filter("num_articles > 0")
        .selectExpr(
            "publisher", "num_articles", "days[0] AS median_days", "days[1] AS p90_days"
        )
    )
