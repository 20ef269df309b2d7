"""User segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.analytics.customers import total_spent
from cartload.runtime.scratch import cached, materialize
from cartload.runtime.threads import map_concurrently


def segment_users(
    orders: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Return each user's order count, spend, days since their last order and ``segment``.

    Recency is relative to the latest order in the dataset. k-means can converge to a poor local
    optimum, so ``restarts`` models are fitted concurrently and the lowest-cost one is used.
    """
    by_user = orders.dropna(subset=["user_id", "order_timestamp"]).groupBy("user_id")
    last_day = F.unix_date(F.max("order_timestamp").cast("date")).alias("last_day")
    users = materialize(
        by_user.agg(F.count("*").alias("order_count"), total_spent(), last_day)
    )
    (latest_day,) = users.agg(F.max("last_day")).first()
    recency = F.lit(latest_day).cast("int") - F.col("last_day")
    users = users.withColumn("recency_days", recency).drop("last_day")
    if latest_day is None:
        return users.withColumn("segment", F.lit(0))

    features = users.withColumn("features", _standardised_features(users))
    with cached(features.select("features")) as training:

        def fit(seed: int) -> KMeansModel:
            return KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(
                training
            )

        models = map_concurrently(orders.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        *users.columns, F.col("prediction").alias("segment")
    )


def _standardised_features(users: DataFrame) -> Column:
    # Log-transform order count and spend so that a few outliers do not dominate the segments.
    features = [
        F.log1p("order_count"),
        F.log1p(F.greatest("total_spent", F.lit(0.0))),
        F.col("recency_days").cast("double"),
    ]
    stats = users.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(F.array(*scaled))
