"""Predefined report queries that run the corpus operators on a data directory with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.decontamination import build_contamination_report
from storepulse.llm.documents import BENCHMARK, DOCUMENTS, LABELS
from storepulse.llm.language_id import fit_language_id, identify_languages
from storepulse.llm.language_model import fit_language_model, score_texts
from storepulse.llm.licenses import scan_licenses
from storepulse.llm.mixing import MixConfig, build_mix_report, cyclic_weights
from storepulse.llm.near_duplicates import cluster_near_duplicates
from storepulse.llm.quality import evaluate_quality
from storepulse.llm.repeated_spans import remove_repeated_spans
from storepulse.llm.secret_scan import BASE_RULES, find_secrets
from storepulse.llm.subwords import SubwordVocabulary
from storepulse.llm.toxicity import fit_toxicity, score_toxicity

TRAINING_MIX = MixConfig(cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains the document."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the best-matching item."""
    return build_contamination_report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels for 25% of the documents are held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).where(~held_out))
    return score_toxicity(docs, model, TOXICITY_THRESHOLD).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier ones, with a hash of the retained text."""
    return remove_repeated_spans(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_mix_report(DOCUMENTS.read(spark, data_dir), TRAINING_MIX)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the highest template containment score among its notices."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("containment"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_id(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a corpus language model, holding out 10% of documents from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.where(~held_out), SubwordVocabulary())
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans detected in each document, with counts and a hash of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_spans(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the base rules and its group's outlier checks."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).withColumn(
        "outliers", F.array_join("outliers", ",")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
