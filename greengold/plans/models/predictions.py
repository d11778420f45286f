"""Classifiers for prioritizing worker tasks.

Each job trains on data before a cutoff, scores the remaining rows, and saves its model in the target's
``models`` directory. If ``model`` is the path of a saved model, the job scores with it and skips training.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.times import (
    DEFAULT_AS_OF,
    lookback_start,
    needs_run_time,
    format_file_timestamp,
)
from greengold.operators.classifier import (
    NUM_FEATURES,
    fit_classifier,
    with_probability,
)
from greengold.operators.joins import lookup_join
from greengold.operators.merge import greatest_per_key
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.files import Folder
from greengold.sources.scratch import stage
from greengold.sources.store import Store

_LINK_FEATURES = {
    "host": "split_part(url, '/', 3)",
    "ending": r"regexp_extract(lower(substring_index(url, '?', 1)), r'[./]([a-z]+)\z')",
    "parameter": r"regexp_extract(lower(url), r'\?([a-z_]*)')",
}

_ARTICLE_ATTRIBUTES = ("publisher", "genre", "year", "published_date")
_AGE_IN_YEARS = "coalesce(datediff(date(refresh_time), published_date) DIV 365, year(refresh_time) - try_cast(year AS smallint))"
_REFRESH_FEATURES = {
    "status": "oa_status_before",
    "publisher": "publisher",
    "genre": "genre",
    "age": f"width_bucket({_AGE_IN_YEARS}, 0, 6, 6)",
}


@needs_run_time
def predict_pdf_validity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 30,
    num_features: int = NUM_FEATURES,
    model: str | None = None,
) -> DataFrame:
    """Predict whether a link points to a PDF using only features of its URL.

    Scores links that are unchecked or were only checked in the last ``held_out_days``. For the latter,
    ``is_pdf`` is the ground-truth label for model evaluation.
    """
    store = Store(spark, source, target)
    is_training = F.col("is_pdf").isNotNull() & (
        F.col("last_checked") < lookback_start(as_of, days=held_out_days)
    )
    links = store.read("pdf_url").withColumn("is_example", is_training)

    def fit() -> PipelineModel:
        training_data = links.filter("is_example")
        return fit_classifier(
            training_data,
            _LINK_FEATURES,
            "is_pdf",
            prior_sd=1.0,
            num_features=num_features,
        )

    unseen_links = links.groupBy("url").agg(
        F.expr("bool_or(is_pdf) AS is_pdf"), F.expr("count_if(is_example) AS examples")
    )
    unseen_links = unseen_links.filter("examples = 0").drop("examples")
    return with_probability(
        unseen_links,
        _load_or_fit(store, model, f"pdf_validity_{format_file_timestamp(as_of)}", fit),
    )


@needs_run_time
def predict_refresh_change(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 7,
    num_features: int = NUM_FEATURES,
    model: str | None = None,
) -> DataFrame:
    """Predict whether a refresh changes an article's status from its prior status, publisher, genre and age.

    Scores refreshes from the last ``held_out_days``; ``changed`` is the ground-truth label.
    """
    store = Store(spark, source, target)
    refreshes = (
        store.read("pub_refresh_result")
        .dropna()
        .groupBy("id", "refresh_time", "oa_status_before")
    )
    refreshes = refreshes.agg(
        F.expr("bool_or(oa_status_after != oa_status_before) AS changed")
    )
    articles = store.read(LIVE).selectExpr("doi AS id", "updated", *_ARTICLE_ATTRIBUTES)
    latest_articles = greatest_per_key(
        articles, ["id"], ["updated", *_ARTICLE_ATTRIBUTES]
    )
    enriched = stage(lookup_join(refreshes, latest_articles, ["id"], "left"))
    is_training = F.col("refresh_time") < lookback_start(as_of, days=held_out_days)

    def fit() -> PipelineModel:
        training_data = enriched.filter(is_training)
        return fit_classifier(
            training_data,
            _REFRESH_FEATURES,
            "changed",
            prior_sd=0.5,
            num_features=num_features,
        )

    fitted_model = _load_or_fit(
        store, model, f"refresh_change_{format_file_timestamp(as_of)}", fit
    )
    return with_probability(enriched.filter(~is_training), fitted_model).select(
        *refreshes.columns, "probability"
    )


def _load_or_fit(
    store: Store, model_path: str | None, name: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load ``model_path`` if given. Otherwise fit and save a model as ``name``, reusing an existing one on retry."""
    folder = Folder(store.spark, f"{store.target}/models")
    if not model_path:
        folder.publish(name, lambda path: fit().save(path))
    return PipelineModel.load(model_path or f"{folder.path}/{name}")
