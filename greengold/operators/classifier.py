"""Logistic regression on categorical features."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.sources.scratch import stage_with_metric

# Feature hashing bounds the model size regardless of the number of hosts or publishers.
NUM_FEATURES = 2**16
_ITERATIONS = 25


def fit_classifier(
    train_df: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    prior_sd: float,
    num_features: int = NUM_FEATURES,
) -> PipelineModel:
    """Fit a model that predicts the boolean ``label_col`` from ``features``, a mapping of name to SQL expression.

    The pipeline includes feature extraction, so a saved model can score raw rows. ``prior_sd`` is the prior
    standard deviation of a feature's effect on the log-odds, which regularizes rare values. Training runs on
    distinct feature combinations weighted by count, rather than on individual rows. Features are hashed into
    ``num_features`` buckets regardless of input size; increase it when the distinct feature count approaches it.
    """
    features_sql = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))" for name, expr in features.items()
    )
    featurizer = SQLTransformer(
        statement=f"SELECT *, array({features_sql}) AS traits FROM __THIS__"
    )
    weighted_df = (
        featurizer.transform(train_df)
        .groupBy("traits", F.expr(f"int({label_col}) AS label"))
        .count()
    )
    # Add one featureless example per class so the fit is well defined even if a class never occurs.
    pseudo_examples = train_df.sparkSession.sql(
        "SELECT array(), explode(array(0, 1)), 1L"
    )
    # A fixed summation order makes the fit reproducible.
    weighted_df = (
        weighted_df.union(pseudo_examples)
        .hint("rebalance", "traits")
        .sortWithinPartitions("traits", "label")
    )
    weighted_df, total_weight = stage_with_metric(weighted_df, F.sum("count"))
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (total_weight * prior_sd**2),
        standardization=False,
        maxIter=_ITERATIONS,
    )
    return PipelineModel(
        [featurizer, hashing_tf, regression.fit(hashing_tf.transform(weighted_df))]
    )


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )
