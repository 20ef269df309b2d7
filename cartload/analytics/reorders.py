"""Reorder probability model, trained on order items that have a ``reordered`` label."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.runtime.scratch import cached, materialize

_FEATURES = [
    "bought_before",
    "has_prior_order",
    "bought_before_with_prior_order",
    "unidentified",
    "cart_depth",
]
_MIN_PROBABILITY = 1e-6


def score_reorders(items: DataFrame, cutoff: date) -> DataFrame:
    """Train on items dated before ``cutoff`` and score those dated on or after it.

    No feature uses the ``reordered`` label, which prevents target leakage.
    If there are no labeled training items, every probability is 0.5.
    """
    features = materialize(_with_features(items))
    training = features.where(F.col("date") < cutoff).dropna(subset="reordered")
    to_score = features.where(F.col("date") >= cutoff)
    model = _fit(training)
    if model is None:
        return to_score.select(
            "id", "reordered", F.lit(0.5).alias("reorder_probability")
        )
    probability = _predict_probability(model)
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return to_score.select("id", "reordered", clipped.alias("reorder_probability"))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build the probability as a column expression, so only the coefficients are sent to executors.

    ``transform`` would also serialize the training summary and its SparkSession, which is no longer
    serializable once any job in the session has observed metrics.
    """
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _with_features(items: DataFrame) -> DataFrame:
    """Build point-in-time features for each item as of its order time."""
    join_keys = ["user_id", "product_id"]
    ordered_at = F.coalesce("order_timestamp", F.col("date").cast("timestamp_ntz"))
    first_purchases = items.groupBy(join_keys).agg(
        F.min(ordered_at).alias("first_bought_at")
    )
    bought_before = F.col("first_bought_at") < ordered_at
    has_prior_order = F.isnotnull("days_since_prior_order")
    features = {
        "bought_before": bought_before,
        "has_prior_order": has_prior_order,
        "bought_before_with_prior_order": bought_before & has_prior_order,
        "unidentified": F.isnull("first_bought_at"),
        "cart_depth": F.floor(F.log2(F.greatest("add_to_cart_order", F.lit(1)))),
    }
    numeric = [
        F.coalesce(features[n].cast("double"), F.lit(0.0)).alias(n) for n in _FEATURES
    ]
    return lookup(items, first_purchases, join_keys).select(
        "id", "date", "reordered", *numeric
    )


def _fit(training: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression to all training items, or return None if there are none.

    The features have low cardinality, so the items aggregate to at most a few hundred weighted rows
    for each iteration to scan. A pseudocount of 0.5 per row keeps the coefficients finite.
    """
    outcomes = [
        F.struct(
            F.lit(float(label)).alias("label"),
            (F.count_if(F.col("reordered") == label) + 0.5).alias("weight"),
        )
        for label in (False, True)
    ]
    aggregated = training.groupBy(_FEATURES).agg(F.array(*outcomes).alias("outcomes"))
    with cached(
        aggregated.select(*_FEATURES, F.inline("outcomes")).repartition(1)
    ) as weighted:
        if weighted.isEmpty():
            return None
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
        return regression.fit(assembler.transform(weighted))
