"""Recommendations of products that a user has not purchased yet.

Users are clustered by taste (see ``tastes``). A product's score blends its purchase share within
the user's cluster with its global purchase share. The blend weight maximizes the likelihood of
held-out purchases, so the model falls back to best sellers if clusters have no predictive value.
Each cluster has one product ranking, and a user gets the top-ranked products they have not bought.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.analytics.tastes import cluster_users_by_taste
from cartload.operators.dedup import top_n_per_key
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_rank
from cartload.runtime.scratch import materialize

_HOLDOUT_MODULUS = 5
_BLEND_WEIGHTS = [step / 20 for step in range(20)]
_RANKS_PER_ROW = 1000


@dataclass(frozen=True)
class Recommender:
    """A cluster-based recommendation model fitted on order items.

    Attributes:
        purchases: Distinct user-product pairs, restricted to catalog products.
        users: Every user with an item, their cluster (``taste``) and product count (``owned``).
        charts: Per-cluster ``score`` and 1-based rank (``place``) of every catalog product.
        blend: Weight of the in-cluster purchase share when blended with the global share.
    """

    purchases: DataFrame
    users: DataFrame
    charts: DataFrame
    blend: float

    @classmethod
    def fit(
        cls, items: DataFrame, products: DataFrame, num_clusters: int = 16
    ) -> Recommender:
        catalog = products.select("product_id")
        catalog_items = lookup(items, catalog, "product_id", "left_semi").select(
            "user_id", "product_id"
        )
        is_holdout = F.pmod(F.xxhash64("user_id", "product_id"), _HOLDOUT_MODULUS) == 0
        purchases = materialize(
            catalog_items.dropna().distinct().withColumn("held_out", is_holdout)
        )
        clusters = cluster_users_by_taste(
            purchases.where(~F.col("held_out")), num_clusters
        )
        purchase_counts = purchases.groupBy("user_id").agg(F.count("*").alias("owned"))
        users = items.select("user_id").dropna().distinct()
        users = users.join(purchase_counts, "user_id", "left").join(
            clusters, "user_id", "left"
        )
        # Assign unclustered users to an extra fallback cluster.
        users = materialize(users.fillna({"owned": 0, "taste": num_clusters}))

        sales = lookup(purchases, users, "user_id", "inner").groupBy(
            "taste", "product_id"
        )
        sales = sales.agg(
            F.count("*").alias("buyers"), F.count_if("held_out").alias("held_out")
        )
        cluster_products = catalog.withColumn(
            "taste", F.explode(F.lit(list(range(num_clusters + 1))))
        )
        cluster_products = materialize(
            cluster_products.join(sales, ["taste", "product_id"], "left").fillna(0)
        )
        weight = _select_blend_weight(
            _with_shares(cluster_products, F.col("buyers") - F.col("held_out"))
        )
        return cls(
            purchases,
            users,
            _rank_products(_with_shares(cluster_products, F.col("buyers")), weight),
            weight,
        )

    def recommend(self, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` unpurchased products for each user.

        A user gets fewer only if the catalog is exhausted. ``rank`` is 1-based, by descending score.
        """
        candidates = lookup(
            _candidate_ranks(self.users, limit),
            self.charts,
            ["taste", "place"],
            "inner",
        )
        unpurchased = candidates.join(
            self.purchases, ["user_id", "product_id"], "left_anti"
        )
        top_products = top_n_per_key(unpurchased, ["user_id"], ["place"], limit, "rank")
        return top_products.select("user_id", "rank", "product_id", "score")


def _with_shares(cluster_products: DataFrame, buyer_count: Column) -> DataFrame:
    """Add each product's in-cluster and global share of ``buyer_count``."""
    counts = cluster_products.withColumn("counted", buyer_count)
    stats = counts.groupBy("taste").agg(F.sum("counted"), F.count("*")).collect()
    totals = [total for _, total, _ in sorted(stats)]
    num_products = stats[0][2] if stats else 1
    # Laplace smoothing gives every product a nonzero probability.
    smoothed_count = F.sum("counted").over(Window.partitionBy("product_id")) + 1
    global_share = smoothed_count / (sum(totals) + num_products)
    cluster_share = F.try_divide("counted", F.get(F.lit([*totals, 0]), "taste"))
    return counts.withColumns(
        {"overall": global_share, "in_group": F.coalesce(cluster_share, global_share)}
    )


def _blended_score(weight: float) -> Column:
    return weight * F.col("in_group") + (1 - weight) * F.col("overall")


def _select_blend_weight(shares: DataFrame) -> float:
    aggs = (
        F.sum(F.col("held_out") * F.log(_blended_score(weight)))
        for weight in _BLEND_WEIGHTS
    )
    log_likelihoods = shares.agg(*aggs).first()
    return max(
        zip(_BLEND_WEIGHTS, log_likelihoods), key=lambda candidate: candidate[1] or 0
    )[0]


def _rank_products(shares: DataFrame, weight: float) -> DataFrame:
    scored = materialize(
        shares.select("taste", "product_id", _blended_score(weight).alias("score"))
    )
    ranked = with_rank(scored, ["taste", F.desc("score"), "product_id"], "place")
    # Convert global ranks to per-cluster ranks: each cluster spans `catalog_size` consecutive rows.
    catalog_size = scored.where(F.col("taste") == 0).count()
    cluster_rank = F.col("place") - F.col("taste").cast("bigint") * catalog_size
    return materialize(ranked.withColumn("place", cluster_rank))


def _candidate_ranks(users: DataFrame, limit: int) -> DataFrame:
    """Generate enough top ranks for each user to cover ``limit`` unpurchased products."""
    max_rank = F.col("owned") + limit
    # Generate ranks in chunks, as one array for the guest account could be as long as the catalog.
    chunks = users.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.select("user_id", "taste", F.explode(ranks).alias("place"))
