"""Weighted mixing of sources into equal-sized shards, each representative of the overall mix.

Each source is read as a stream of documents in a seeded shuffle order, repeated until its target is reached. The
stream is split into blocks of about equal word count, and a splitting tree assigns the blocks to shards. Planning
uses only ids and sizes; texts are joined in at the end.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.documents import deduplicate_by_id, dedup_priority
from storepulse.llm.splitting_tree import MAX_BLOCKS, sample_shard
from storepulse.llm.tasks import Columns, map_batches
from storepulse.llm.words import split_words
from storepulse.sources.storage import materialize

# Capped because the source table is collected and broadcast, and every tree node holds a count per source.
MAX_SOURCES = 100_000

# Cumulative sums are split into 2**_SLICE_BITS hash ranges per source, so no task has to scan an entire source.
_SLICE_BITS = 12
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]


def cyclic_weights(*pattern: float) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` in source order."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


@dataclass(frozen=True)
class MixConfig:
    """Settings for weighting sources and sizing shards.

    The word budget is ``budget`` times the corpus word count, allocated by weight. No source is read more than
    ``max_epochs`` times. ``weights`` receives the source names sorted by code point, nulls last, and returns their
    weights. A shard has ``shard_blocks`` blocks of about ``block_words`` words; the block size is increased if there
    would otherwise be too many blocks.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap to the others by weight."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of zero or more")
    targets = [Fraction(0)] * len(sizes)
    words_left = Fraction(budget) * sum(sizes)
    weight_left = sum(map(Fraction, weights))
    active_sources = (source for source in range(len(sizes)) if weights[source])
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            words_left * Fraction(weights[source]) / weight_left,
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - Fraction(weights[source])
    return targets


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source)`` for each document.

    ``taken`` is the number of words the document contributes to the shards, and sums to the rounded target for each
    source. A null or blank text has size 0 and is never sampled. A null ``source`` is treated as its own source. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the longest text.
    """
    doc_stats, assignments = _plan_mix(_prepare_documents(docs), config)
    sampled_words = assignments.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    report = doc_stats.join(sampled_words, "doc_id", "left").fillna(0, ["taken"])
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by :func:`build_mix_report` as ``(shard, position, doc_id, source, epoch, words, text)``.

    ``position`` gives the read order within a shard. Texts are kept whole, except that each source's last text is
    truncated at the word that reaches the target.
    """
    documents = _prepare_documents(docs)
    _, assignments = _plan_mix(documents, config)
    truncated = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, F.col("words").cast("int")), ""
    )
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(truncated)
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy("slot", "offset")) - 1
    )
    joined = assignments.join(deduplicate_by_id(documents, "source"), "doc_id")
    return joined.select(
        "shard",
        position.alias("position"),
        "doc_id",
        "source",
        "epoch",
        "words",
        text.alias("text"),
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    string_cols = (F.col(name).cast("string") for name in ("source", "text"))
    return docs.select(F.col("doc_id").cast("long"), *string_cols, dedup_priority())


def _plan_mix(documents: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their source statistics, and their shard assignments (one per document and epoch)."""
    spark = documents.sparkSession
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = materialize(
        deduplicate_by_id(
            documents.select("doc_id", "source", size, "precedence"), "source"
        )
    )
    sources = _build_source_table(doc_sizes, config)
    source_lookup = F.broadcast(spark.createDataFrame(sources))
    doc_stats = doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))

    quota_words = sources["quota"].to_numpy()
    block_words = max(config.block_words, math.ceil(quota_words.sum() / MAX_BLOCKS))
    samples = _expand_epochs(doc_stats, config).withColumn(
        "block", F.expr(f"offset div {block_words}")
    )
    return doc_stats, samples.join(
        _sample_shard_blocks(spark, -(-quota_words // block_words), config),
        ["number", "block"],
    )


def _build_source_table(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
    names = [row.source for row in totals]
    source_sizes = [row.size for row in totals]
    targets = compute_capped_targets(
        source_sizes, config.weights(names), config.budget, config.max_epochs
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(source_sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


def _expand_epochs(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with its ``offset`` in the source stream and ``words`` taken."""
    sort_key = F.xxhash64("doc_id", F.lit(config.seed))
    keyed = doc_stats.where(F.col("size") > 0).withColumns(
        {"lot": sort_key, "slice": F.shiftright(sort_key, 64 - _SLICE_BITS)}
    )
    slice_sizes = keyed.groupBy("number", "slice").agg(F.sum("size").alias("size"))
    slice_offset = F.sum("size").over(
        Window.partitionBy("number").orderBy("slice")
    ) - F.col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy("number", "slice").orderBy("lot", "doc_id")
    ) - F.col("size")
    return (
        keyed.join(
            slice_sizes.select("number", "slice", slice_offset.alias("before")),
            ["number", "slice"],
        )
        .withColumn("before", F.col("before") + local_offset)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("offset", F.col("epoch") * F.col("source_size") + F.col("before"))
        .withColumn("words", F.least("size", F.col("quota") - F.col("offset")))
        .where(F.col("words") > 0)
        .select("doc_id", "number", "size", "epoch", "offset", "words")
    )


def _sample_shard_blocks(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return ``(shard, slot, number, block)`` rows, computing each shard's blocks independently."""
    n_shards = math.ceil(quotas.sum() / config.shard_blocks)
    seed = config.seed

    def sample_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch["id"].to_pylist():
            sources, blocks = sample_shard(quotas, shard, n_shards, seed)
            yield np.full(len(blocks), shard), np.arange(len(blocks)), sources, blocks

    # Materialize, or Spark would estimate the output size from the small range of shard ids and broadcast it.
    return materialize(
        map_batches(
            spark.range(n_shards),
            sample_batch,
            "shard bigint, slot bigint, number bigint, block bigint",
        )
    )
