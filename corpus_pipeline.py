"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartload.llm import stages
from cartload.runtime.scratch import discard_scratch, materialize
from cartload.session import build_session

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.redact_secrets),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the documents in a corpus directory.

    Each stage's output is materialized in the shared scratch directory, so no stage is computed
    twice and losing an executor only reruns that executor's tasks.
    """
    docs_df = stages.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        discard_scratch(spark)


if __name__ == "__main__":
    main()
