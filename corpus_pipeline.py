"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact secrets and weight sources.

Each stage consumes the full output of the previous one. That output is materialized as Parquet and read back, so
losing an executor requires recomputing at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.decontamination import drop_contaminated
from storepulse.llm.documents import BENCHMARK, DOCUMENTS
from storepulse.llm.mixing import mix_sources
from storepulse.llm.near_duplicates import drop_near_duplicates
from storepulse.llm.quality import drop_low_quality
from storepulse.llm.queries import TRAINING_MIX
from storepulse.llm.secret_scan import redact_secrets
from storepulse.session import build_session
from storepulse.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or are outliers within their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are all kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of any benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text remains null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, in shuffled shards. Each must have an id and at least one word."""
    return mix_sources(docs, TRAINING_MIX)


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix for the documents in ``sf_dir``; empty if there are none or all are filtered out.

    Every stage except the last preserves all input columns, regardless of their names.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
