"""Tests model quality on held-out data and the handling of edge-case and empty input."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cartload.analytics.departments import predict_departments
from cartload.analytics.recommendations import Recommender
from cartload.analytics.reorders import score_reorders
from cartload.analytics.segments import segment_users
from cartload.plans import insights
from cartload.runtime.frames import literal_frame
from cartload.sources.dataset import Dataset
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_matches_sql, assert_rows, connect

CUTOFF = date(2025, 3, 22)


def log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def test_reorder_scores_beat_base_rate(spark, medium_data):
    scored = insights.reorder_model(spark, medium_data).dropna().toPandas()
    items = (
        Dataset(spark, medium_data).curated(ORDER_ITEMS).where(F.col("date") < CUTOFF)
    )
    (base_rate,) = items.agg(F.avg(F.col("reordered").cast("int"))).first()
    y_true = scored.reordered
    y_prob = scored.reorder_probability
    roc_auc = (y_prob.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()
    assert roc_auc > 0.8
    assert log_loss(y_true, y_prob) < 0.8 * log_loss(y_true, base_rate)


def test_reorder_scores_have_no_label_leakage_and_cover_edge_cases(spark, awkward_data):
    items = Dataset(spark, awkward_data).curated(ORDER_ITEMS)
    scored = score_reorders(items, CUTOFF)
    holdout_sql = (
        "SELECT id, reordered FROM curated_order_items WHERE date >= '2025-03-22'"
    )
    assert_matches_sql(scored.drop("reorder_probability"), holdout_sql, awkward_data)
    assert all(0 < row.reorder_probability < 1 for row in scored.collect())
    masked_items = items.withColumn(
        "reordered", F.when(F.col("date") < CUTOFF, F.col("reordered"))
    )
    masked_scores = score_reorders(masked_items, CUTOFF)
    assert_rows(masked_scores.drop("reordered"), scored.drop("reordered").collect())
    untrained_scores = score_reorders(items, date(1900, 1, 1))
    assert_rows(untrained_scores.select("reorder_probability").distinct(), [(0.5,)])


def test_reorder_scoring_works_in_session_with_observed_metrics(spark):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1}
    items = spark.range(102).selectExpr(
        "string(id) AS id",
        "string(id) AS user_id",
        "'p' AS product_id",
        "1 AS add_to_cart_order",
        "if(id % 2 = 1, 7, NULL) AS days_since_prior_order",
        "if(id % 2 = 1, id < 80, id < 10) AS reordered",
        "CAST(NULL AS timestamp_ntz) AS order_timestamp",
        "if(id < 100, date'2025-03-01', date'2025-04-01') AS date",
    )
    scores = dict(score_reorders(items, CUTOFF).drop("reordered").collect())
    assert scores == pytest.approx({"100": 5.5 / 51, "101": 40.5 / 51}, abs=1e-3)


def test_department_predictions_beat_majority_class_baseline(spark, medium_data):
    catalog = Dataset(spark, medium_data).curated(PRODUCTS).dropna().collect()
    ((majority_class, _),) = Counter(row.department for row in catalog).most_common(1)
    predictions = insights.department_imputation(spark, medium_data).dropna().toPandas()
    accuracy = (predictions.predicted_department == predictions.department).mean()
    assert accuracy >= (predictions.department == majority_class).mean() + 0.4


def test_new_products_with_names_get_known_departments(spark, awkward_data):
    catalog = Dataset(spark, awkward_data).curated(PRODUCTS).collect()
    labels = {
        row.department
        for row in catalog
        if None not in (row.department, row.product_name)
    }
    predictions = insights.department_imputation(spark, awkward_data).collect()
    assert predictions and not {row.product_id for row in predictions} & {
        row.product_id for row in catalog
    }
    for row in predictions:
        assert row.predicted_department in (labels if row.product_name else {None})


def test_department_prediction_supports_high_cardinality_labels(spark):
    rare_examples = [(f"Kind{i} kind{i} box", f"d{i}") for i in range(300)]
    rows = [*rare_examples, ("-", "wordless"), ("?", "wordless")]
    train_df = literal_frame(spark, rows, "product_name string, department string")
    expected = [*rare_examples, ("box", "d0"), ("unheard of", "wordless"), (None, None)]
    products = literal_frame(
        spark, [(name,) for name, _ in expected], "product_name string"
    )
    assert_rows(predict_departments(train_df, products), expected)


def best_k_means_cost(points: np.ndarray, runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < 5:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum())],
                ]
            )
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("dataset", ["small_data", "medium_data"])
def test_segment_cost_is_close_to_best_of_ten_k_means_runs(spark, request, dataset):
    users = insights.user_segments(spark, request.getfixturevalue(dataset)).toPandas()
    spent = users.total_spent.clip(lower=0)
    points = np.column_stack(
        [np.log1p(users.order_count), np.log1p(spent), users.recency_days]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert distances[users.index, users.segment].sum() <= 1.25 * best_k_means_cost(
        points
    )


def test_segment_rfm_features(spark, awkward_data):
    sql = """
        SELECT user_id, count(*) AS order_count,
               coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_spent,
               (max(max(order_timestamp)::DATE) OVER () - max(order_timestamp)::DATE)::INTEGER
                   AS recency_days
        FROM curated_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL
        GROUP BY user_id
    """
    users = insights.user_segments(spark, awkward_data).where(
        F.col("segment").between(0, 4)
    )
    assert_matches_sql(users.drop("segment"), sql, awkward_data)


def test_identical_users_share_segment_when_fewer_users_than_segments(spark):
    orders = [(None, user, user, datetime(2025, 3, 1), 0.1, None) for user in "abc"]
    segments = segment_users(spark.createDataFrame(orders, ORDERS.schema)).select(
        "segment"
    )
    assert segments.count() == 3 and segments.distinct().count() == 1


def collect_products_by_user(df) -> dict[str, set[str]]:
    products = defaultdict(set)
    for user, product in df.select("user_id", "product_id").dropna().collect():
        products[user].add(product)
    return products


def count_recommendation_hits(items, products) -> tuple[int, int]:
    """Return hit counts on held-out purchases for the recommender and the popularity baseline."""
    train_df = items.where(F.col("date") < CUTOFF)
    purchased = collect_products_by_user(train_df)
    holdout = collect_products_by_user(items.where(F.col("date") >= CUTOFF))
    recommended = collect_products_by_user(
        Recommender.fit(train_df, products).recommend()
    )
    by_popularity = [
        p
        for p, _ in Counter(row.product_id for row in train_df.collect()).most_common()
    ]
    baseline = {
        user: {*[p for p in by_popularity if p not in purchased[user]][:10]}
        for user in purchased
    }
    return tuple(
        sum(len(predictions[user] & holdout[user]) for user in purchased)
        for predictions in (recommended, baseline)
    )


def test_recommendations_beat_popularity_baseline_when_users_have_preferences(spark):
    rng, rows = random.Random(0), []
    for user in range(200):
        for day in (1, 2, 30):
            preferred = rng.sample(range(user % 10, 200, 10), 4)
            rows += [
                (f"{user}-{day}", str(user), str(p), date(2025, 3, day))
                for p in preferred
            ]
    schema = "order_id string, user_id string, product_id string, date date"
    items = literal_frame(spark, rows, schema)
    hits, baseline_hits = count_recommendation_hits(
        items, items.select("product_id").distinct()
    )
    assert hits > 3 * baseline_hits


def test_recommendations_are_comparable_to_baseline_on_popularity_driven_data(
    spark, medium_data
):
    data = Dataset(spark, medium_data)
    hits, baseline_hits = count_recommendation_hits(
        data.curated(ORDER_ITEMS), data.curated(PRODUCTS)
    )
    assert hits >= 0.95 * baseline_hits > 0


def test_recommends_up_to_ten_unpurchased_products_per_user(spark, awkward_data):
    with connect(awkward_data) as connection:
        catalog = {
            p
            for (p,) in connection.sql(
                "SELECT product_id FROM curated_products"
            ).fetchall()
        }
        sql = "SELECT user_id, list(product_id) FROM curated_order_items GROUP BY 1"
        purchased = {
            user: set(products) for user, products in connection.sql(sql).fetchall()
        }
    recommended = (
        insights.product_recommendations(spark, awkward_data).orderBy("rank").collect()
    )
    for user in purchased.keys() - {None}:
        user_recs, candidates = [
            row for row in recommended if row.user_id == user
        ], catalog - purchased[user]
        assert [row.rank for row in user_recs] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({row.product_id for row in user_recs} & candidates) == len(user_recs)


def test_top_k_recommendations_are_prefix_of_full_ranking(spark, small_data):
    data = Dataset(spark, small_data)
    items = data.curated(ORDER_ITEMS)
    products = data.curated(PRODUCTS)
    model = Recommender.fit(items, products)
    full_ranking = model.recommend(limit=products.count())
    assert_rows(model.recommend(limit=3), full_ranking.where("rank <= 3").collect())


@pytest.mark.parametrize(
    "query",
    [
        insights.reorder_model,
        insights.department_imputation,
        insights.user_segments,
        insights.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
