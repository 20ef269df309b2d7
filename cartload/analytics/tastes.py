"""User clustering by purchase history, at a cost linear in the number of purchases.

Implicit ALS (Hu, Koren and Volinsky, "Collaborative filtering for implicit feedback datasets",
2008) learns latent factors for each user, and k-means clusters the L2-normalized factor vectors.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.runtime.scratch import cached, materialize

# ALS processes all purchases of a user or product in one task, so keys above this count are salted.
PURCHASES_PER_PART = 100_000

_PURCHASES_PER_TASK = 5_000_000
_RANK = 12
_ITERATIONS = 4


def cluster_users_by_taste(
    purchases: DataFrame, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Assign each ``user_id`` a cluster id (``taste``) in ``range(num_clusters)``.

    ``purchases`` should already be deduplicated and materialized.
    """
    users = purchases.select("user_id").distinct()
    if not (purchase_count := purchases.count()):
        return users.withColumn("taste", F.lit(0))
    num_blocks = purchase_count // _PURCHASES_PER_TASK + 1
    als = ALS(implicitPrefs=True, rank=_RANK, maxIter=_ITERATIONS, seed=seed)
    als.setNumBlocks(num_blocks)
    factors = als.fit(_build_ratings(purchases)).userFactors
    vectors = factors.select("id", array_to_vector(F.col("features")).alias("factors"))
    with cached(
        Normalizer(inputCol="factors", outputCol="features").transform(vectors)
    ) as features:
        kmeans = KMeans(
            k=num_clusters, maxIter=2 * _ITERATIONS, seed=seed, predictionCol="taste"
        )
        # Spark's block solver fails if there are fewer distinct users than clusters.
        clusters = (
            kmeans.setSolver("row")
            .fit(features)
            .transform(features)
            .select("id", "taste")
        )
        # Salted users take the cluster assigned to salt 0.
        hashed_users = users.withColumn("id", _hash_to_als_id("user_id", F.lit(0)))
        return materialize(hashed_users.join(clusters, "id").drop("id"))


def _build_ratings(purchases: DataFrame) -> DataFrame:
    ratings = purchases
    for als_col, key, other_key in (
        ("user", "user_id", "product_id"),
        ("item", "product_id", "user_id"),
    ):
        salt_counts = purchases.groupBy(key).agg(
            F.ceil(F.count("*") / PURCHASES_PER_PART).alias("parts")
        )
        ratings = lookup(
            ratings,
            materialize(salt_counts.where("parts > 1")),
            key,
            keys_like=purchases,
        )
        salt = F.pmod(F.xxhash64(other_key), F.coalesce("parts", F.lit(1)))
        ratings = ratings.withColumn(als_col, _hash_to_als_id(key, salt)).drop("parts")
    return ratings.select("user", "item", F.lit(1.0).alias("rating"))


def _hash_to_als_id(key: str, part: Column) -> Column:
    """Hash a key and its salt to the 32-bit id ALS requires. Colliding keys just share a vector."""
    return F.pmod(F.xxhash64(key, part.cast("bigint")), 2**31).cast("int")
