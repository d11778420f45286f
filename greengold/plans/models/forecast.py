"""Request volume forecasting for the extension."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    date_sequence,
    needs_run_time,
    date_lit,
)
from greengold.operators.requests import CLIENT_EMAIL
from greengold.plans.usage.logs import read_requests
from greengold.sources.store import Store

_WEEKS_OF_HISTORY = 4
# Cap the adjustment for last week's traffic level, since one week is a small sample.
_MAX_DRIFT = 0.05


def weekly_forecast(requests: DataFrame, first_day: date) -> DataFrame:
    """Return ``day, requests, forecast`` for the week starting on ``first_day``, forecast from prior days only.

    Each forecast is the four-week median for that weekday, scaled by last week's level relative to the medians.
    Medians are robust to spikes and incomplete logs. Past days without requests are treated as missing, not zero.
    """
    history_start = first_day - timedelta(weeks=_WEEKS_OF_HISTORY)
    last_day = first_day + timedelta(days=6)
    counts = (
        requests.filter(
            F.col("day").between(date_lit(history_start), date_lit(last_day))
        )
        .groupBy("day")
        .count()
    )
    forecast_days = requests.sparkSession.tvf.explode(
        date_sequence(first_day, last_day)
    ).toDF("day")
    days = counts.unionByName(forecast_days, allowMissingColumns=True).withColumn(
        "ahead", F.datediff("day", date_lit(first_day))
    )
    weekday_stats = days.groupBy(F.weekday("day")).agg(
        F.expr("max(day) AS day"),
        F.expr("coalesce(sum(count) FILTER (WHERE ahead >= 0), 0) AS requests"),
        F.expr("median(count) FILTER (WHERE ahead < 0) AS usual"),
        F.expr("sum(count) FILTER (WHERE ahead BETWEEN -7 AND -1) AS last_week"),
    )
    drift_sql = f"least(greatest(coalesce(median(last_week / usual), 1), {1 - _MAX_DRIFT}), {1 + _MAX_DRIFT}) AS drift"
    stats_with_drift = weekday_stats.selectExpr(
        "inline(collect_list(struct(day, requests, usual)))", drift_sql
    )
    return stats_with_drift.selectExpr(
        "day", "requests", "coalesce(usual * drift, 0) AS forecast"
    )


@needs_run_time
def forecast_daily_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date | None = None,
    archive: str | None = None,
    client_email: str = CLIENT_EMAIL,
    request_table: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily request counts for one week.

    Defaults to the week before the run, where a count far below its forecast suggests missing logs. For
    capacity planning, pass today as ``first_day``.
    """
    requests = read_requests(
        Store(spark, source, target), archive, client_email, request_table
    )
    return weekly_forecast(requests, first_day or as_of.date() - timedelta(weeks=1))
