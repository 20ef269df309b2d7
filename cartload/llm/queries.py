"""Queries that run each operator on its full input table in a corpus folder (see ``stages``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import stages
from cartload.llm.embedding_dedup import EmbeddingDedup
from cartload.llm.lm_scoring import MatchedModels
from cartload.llm.pii import pseudonymize
from cartload.llm.stages import read_corpus_table
from cartload.llm.url_filter import Rule, classify_urls
from cartload.llm.warc import WarcWriter, build_page_index, read_warc
from cartload.operators.joins import lookup_narrow
from cartload.runtime.scratch import materialize, scratch_location

URL_RULES = [
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
]
# Spark redacts settings with 'secret' in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.cartload.pseudonyms.secret"
_DEMO_KEY = "a public key, only for trying things out"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    classified = classify_urls(
        read_corpus_table(spark, folder, "pages"), list(map(Rule.parse, URL_RULES))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = stages.NEAR_DUPLICATES.classes(
        read_corpus_table(spark, folder, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count (cosine >= 0.95), cluster id and representative flag."""
    clusters = EmbeddingDedup(threshold=0.95).with_classes(
        read_corpus_table(spark, folder, "embeddings")
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-entropy under a target and a background language model.

    The target model is fit on good, non-toxic documents and the background model on all documents.
    """
    labels = read_corpus_table(spark, folder, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    target_ids = materialize(
        labels.select("doc_id", F.lit(True).alias("in_target")).distinct()
    )
    texts = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    docs = lookup_narrow(texts, target_ids, "doc_id")
    models = MatchedModels.fit(target=docs.where("in_target"), background=docs)
    return models.score(docs, in_target=F.col("in_target"), in_background=True)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's verified record."""
    pages = read_corpus_table(spark, folder, "pages")
    files = WarcWriter(min_revisit_bytes=0).write(pages, scratch_location(spark))
    index = build_page_index(read_warc(files, max_payload_bytes=0))
    return index.withColumns(
        {name: F.col(name).cast("bigint") for name in ("page_id", "refers_to")}
    )


def redacted_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    docs = read_corpus_table(spark, folder, "documents")
    scanned = stages.train_secret_scanner(spark).scan(docs, path="source")
    return scanned.select(
        "doc_id", F.size("secrets").alias("n_secrets"), "secrets", "text"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = stages.train_quality_model(spark, folder).score("text")
    scored = read_corpus_table(spark, folder, "documents").select(
        "doc_id", stages.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= stages.MIN_QUALITY).cast("int")
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected PII and pseudonymized text.

    The key is read from the session's ``PSEUDONYM_KEY_SETTING``. If it is unset, a public demo key
    is used and anyone can reverse the pseudonymization.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY).encode()
    pseudonymized = pseudonymize(read_corpus_table(spark, folder, "documents"), key)
    return pseudonymized.select("doc_id", F.size("pii").alias("n_pii"), "pii", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, source size and target, and sampled words and copies."""
    quotas = stages.MIXER.quotas(read_corpus_table(spark, folder, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return quotas.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with each match's item, position and score."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    scanned = stages.DECONTAMINATOR.with_leaks(docs, benchmark)
    return scanned.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )
