"""Corpus pipeline stages and the operator configurations they use.

A corpus folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). Each stage takes a Spark session, the documents returned by
the previous stage, and the corpus folder.

Every stage processes texts without truncation, returns empty output for empty input, and preserves
extra columns regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.decontamination import Decontaminator
from cartload.llm.mixing import Mixer, round_robin_weights
from cartload.llm.quality import QualityModel
from cartload.llm.secret_examples import generate_synthetic_findings
from cartload.llm.secret_scan import REDACTED, SecretScanner
from cartload.llm.simhash_dedup import SimHashDedup

MIN_QUALITY = 0.3
NEAR_DUPLICATES = SimHashDedup(shingle_words=3, max_distance=2)
DECONTAMINATOR = Decontaminator(shingle_words=5, min_similarity=0.8)
MIXER = Mixer(round_robin_weights([1, 2, 3]), total_share=1.0, max_repeats=3.0)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    labels = read_corpus_table(spark, folder, "labels").where(~is_held_out())
    return QualityModel.fit(
        read_corpus_table(spark, folder, "documents"), labels["doc_id", "quality"]
    )


def train_secret_scanner(spark: SparkSession) -> SecretScanner:
    return SecretScanner.train(generate_synthetic_findings(spark))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the folder's labelled documents.

    Scores depend only on the text, so duplicates are all kept or all dropped. Null text is scored
    as empty text. The ``MIN_QUALITY`` threshold is inclusive.
    """
    return docs.where(train_quality_model(spark, folder).score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, ordering null IDs last.

    Null and blank texts form one cluster. Identical rows are also deduplicated.
    """
    return NEAR_DUPLICATES.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null texts and clean duplicates are kept."""
    return DECONTAMINATOR.keep_clean(
        docs, read_corpus_table(spark, folder, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` without dropping any rows.

    Null text stays null, a null source gives the model no signal, and duplicate rows are redacted
    identically.
    """
    redacted_df = train_secret_scanner(spark).redact(docs, path="source")
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its weight.

    The ``copy`` column numbers each row's copies and overwrites any existing column of that name.
    Null text counts as zero words, and identical rows are sampled the same number of times.
    """
    return MIXER.mix(docs)
