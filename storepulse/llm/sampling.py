"""Size-limited, deterministic training samples for the classifiers."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import select_id_and_text
from storepulse.sources.storage import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text to collect to the driver for training."""

    documents: int
    text_bytes: int


def collect_stratified_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Collect distinct, untruncated texts as ``(text, label)``, given ``labels`` with columns ``(doc_id, label)``.

    Each label gets an equal share of ``limit``, and its documents are sampled by a hash of their ids. Rows with a null
    id, a null label, or null or empty text are excluded.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), "label").dropna().distinct()
    )
    valid_labels = materialize(valid_labels.join(texts, "doc_id", "left_semi"))
    class_sizes = materialize(valid_labels.groupBy("label").count())
    num_classes = max(1, class_sizes.count())

    # A uniform hash in [0, 1) scaled by the class size approximates the document's rank within its class.
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    ranked = valid_labels.join(class_sizes, "label").select(
        "doc_id", "label", rank.alias("rank")
    )
    ranked = (
        ranked.where(F.col("rank") < 2 * limit.documents)
        .orderBy("rank", "doc_id", "label")
        .limit(limit.documents)
    )
    candidates = materialize(
        texts.join(F.broadcast(ranked), "doc_id").withColumn(
            "key", F.xxhash64("text", "label")
        )
    )

    sizes = candidates.groupBy(
        "key", "label", F.octet_length("text").alias("size")
    ).agg(F.min("rank").alias("rank"))
    bytes_by_label, selected_keys = Counter(), []
    for key, label, size, _ in (
        sizes.where(F.col("size") > 0)
        .orderBy("rank", "key")
        .limit(limit.documents)
        .collect()
    ):
        if bytes_by_label[label] + size <= limit.text_bytes // num_classes:
            bytes_by_label[label] += size
            selected_keys.append(key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(keys_df), "key", "left_semi")
        .select("key", "text", "label")
        .distinct()
    )
    return sample.toArrow().sort_by("key").select(["text", "label"])
