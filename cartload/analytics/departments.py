"""Naive Bayes classification of new products into departments by product name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.cleaning import clean_strings
from cartload.operators.dedup import keep_latest
from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize
from cartload.specs import DELIVERY_ORDER, PRODUCTS

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Logarithms are stored as fixed-point integers so that sums do not depend on row order.
_LOG_SCALE = 2**32


def suggest_departments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming products that are not stored yet, with a ``predicted_department``.

    The prediction can be used to fill in a missing department or validate the supplied one.
    """
    valid = clean_strings(incoming, PRODUCTS.columns).dropna(subset="product_id")
    new = keep_latest(valid, ["product_id"], DELIVERY_ORDER).join(
        existing, "product_id", "left_anti"
    )
    return predict_departments(
        existing, new.select("product_id", "product_name", "department")
    )


def predict_departments(labeled: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_department`` to ``products`` using naive Bayes trained on ``labeled`` names.

    The model is a table of counts by word and department, so it scales to any number of either.
    Out-of-vocabulary words are ignored, and ties are broken by department name. The prediction is
    null only if the product name is null or there is no training data.
    """
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(_WORD_PATTERN), 0)
    word = F.explode(F.array_distinct(words)).alias("word")
    training = labeled.select("product_name", "department").dropna()
    counts = materialize(
        training.select(word, "department").groupBy("word", "department").count()
    )
    vocabulary = counts.select("word").distinct()
    class_counts = training.groupBy("department").agg(F.count("*").alias("products"))
    word_totals = counts.groupBy("department").agg(F.sum("count").alias("total"))
    departments = class_counts.join(word_totals, "department", "left").select(
        "department",
        _fixed_point_log(F.col("products") + 1).alias("prior"),
        _fixed_point_log(
            F.coalesce("total", F.lit(0)) + max(vocabulary.count(), 1)
        ).alias("word_cost"),
    )
    departments = materialize(departments)

    names = materialize(products.select("product_name").dropna().distinct())
    tokens = materialize(
        lookup(names.select("product_name", word), vocabulary, "word", "left_semi")
    )
    token_counts = tokens.groupBy("product_name").agg(F.count("*").alias("words"))
    names = materialize(
        names.join(token_counts, "product_name", "left").fillna({"words": 0})
    )
    matches = lookup(tokens, counts, "word", "inner").groupBy(
        "product_name", "department"
    )
    evidence = materialize(
        matches.agg(F.sum(_fixed_point_log(F.col("count") + 1)).alias("evidence"))
    )

    def select_best_department(log_evidence: Column) -> Column:
        cost = F.col("words") * F.col("word_cost") - F.col("prior") - log_evidence
        return F.min(F.struct(cost.alias("cost"), "department"))

    scored = lookup(evidence, departments, "department", "inner").join(
        names, "product_name"
    )
    matched = scored.groupBy("product_name").agg(
        select_best_department(F.col("evidence")).alias("matched")
    )
    # With no matching words, the best department depends only on the word count.
    baseline = names.select("words").distinct().crossJoin(departments).groupBy("words")
    unmatched = materialize(
        baseline.agg(select_best_department(F.lit(0)).alias("unmatched"))
    )
    candidates = lookup(names, unmatched, "words").join(matched, "product_name", "left")
    prediction = F.least("matched", "unmatched")["department"].alias(
        "predicted_department"
    )
    return lookup(
        products,
        materialize(candidates.select("product_name", prediction)),
        "product_name",
    )


def _fixed_point_log(value: Column) -> Column:
    return F.rint(F.log(value) * _LOG_SCALE).cast("bigint")
