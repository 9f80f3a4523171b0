"""Exact substring deduplication across documents, using suffix arrays built from a prefix-free parse.

Suffixes with the same first ``length`` bytes have the same first trigger. The parse can therefore be sharded by
trigger, and each shard sorted into global suffix order independently:

1. Find the triggers that occur in multiple documents. All other phrases are unique and need no sorting. Exact
   duplicates of earlier documents are skipped, because they are removed entirely and add no new substrings.
2. Shuffle the phrases of those triggers to their shards, combine the suffix arrays of each shard's dictionary and
   parse, and mark every suffix whose prefix also occurs in an earlier document.
3. Remove the marked bytes from the texts.

Records are packed into one row per input chunk and shard for the shuffle. Duplicates within a chunk are resolved
map-side, so even a passage that occurs in a third of all documents is sent to its shard only once per chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import (
    RaggedArray,
    RollingHash,
    expand_ranges,
    reduce_by_key,
    run_offsets,
    splitmix64_mix,
)
from storepulse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    dedup_priority,
)
from storepulse.llm.prefix_free import Phrases, PrefixFreeParser
from storepulse.llm.tasks import Columns, map_groups, map_texts
from storepulse.llm.words import SPANS_TYPE, find_true_runs, to_span_array
from storepulse.sources.storage import materialize

# Caps the number of hot triggers collected to the driver. The rest are handled like ordinary triggers.
MAX_HOT_TRIGGERS = 100_000

_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the result.

    There is one shard per ``shard_bytes`` of text, with a minimum of ``min_shards``. A trigger is hot if it occurs in
    at least ``hot_documents`` documents; its suffixes are then distributed across shards individually to avoid skew.
    """

    shard_bytes: int = 1 << 22
    min_shards: int = 256
    hot_documents: int = 20_000


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_bytes, spans, kept)``: the maximal removed spans as byte offsets into the UTF-8 text, and the
    remaining bytes, which may end mid-character. Substrings are matched against the original input and never cross
    document boundaries. Repeats within a single document are kept. Null text is treated as empty. Rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated, keeping the longest text.
    """
    parser = PrefixFreeParser(length)
    texts = select_id_and_text(docs, dedup_priority()).where(
        F.col("doc_id").isNotNull()
    )
    duplicates, total_bytes = _find_exact_duplicates(texts, length)
    shards = max(sharding.min_shards, total_bytes // sharding.shard_bytes)

    def map_reduce(
        df: DataFrame,
        map_fn: Callable,
        fields: list[str],
        reduce_fn: Callable,
        schema: str,
    ) -> DataFrame:
        packed_schema = ", ".join(
            ["shard bigint", *(f"{field} binary" for field in fields)]
        )
        packed_df = map_texts(
            df,
            partial(map_fn, parser=parser, shards=shards),
            packed_schema,
            _CHUNK_BYTES,
        )
        return materialize(map_groups(packed_df, ["shard"], reduce_fn, schema))

    def join_with_texts(df: DataFrame, column: str, how: str) -> DataFrame:
        aggregated = df.groupBy("doc_id").agg(
            F.flatten(F.collect_list(column)).alias(column)
        )
        return deduplicate_by_id(texts.join(aggregated, "doc_id", how))

    shared_triggers = map_reduce(
        texts.join(duplicates, "doc_id", "left_anti"),
        _partition_triggers,
        ["doc_ids", "triggers", "documents"],
        partial(_find_shared_triggers, hot_documents=sharding.hot_documents),
        "doc_id bigint, triggers array<int>, hot_triggers array<int>",
    )
    repeats = map_reduce(
        join_with_texts(shared_triggers, "triggers", "inner"),
        partial(
            _partition_phrases, hot_triggers=_collect_hot_triggers(shared_triggers)
        ),
        ["doc_ids", "starts", "counts", "leads", "settled", "excerpts"],
        partial(_find_repeats_in_shard, parser=parser),
        "doc_id bigint, repeats array<bigint>",
    )
    annotated = join_with_texts(repeats.unionByName(duplicates), "repeats", "left")
    return map_texts(
        annotated,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary",
    )


def _find_exact_duplicates(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return exact duplicates of earlier texts, each with one span covering the whole text, and the corpus size."""
    hashed = texts.withColumns(
        {"size": F.octet_length("text").cast("long"), "digest": F.sha2("text", 256)}
    )
    digests = materialize(
        deduplicate_by_id(hashed.drop("text")).where(F.col("size") >= length)
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("members")
    )
    duplicates = digests.join(materialize(groups.where("members > 1")), "digest").where(
        F.col("doc_id") > F.col("original")
    )
    return (
        materialize(duplicates.select("doc_id", F.array("size").alias("repeats"))),
        digests.agg(F.sum("size")).first()[0] or 0,
    )


def _partition_triggers(
    batch: pa.RecordBatch, parser: PrefixFreeParser, shards: int
) -> Columns:
    """Emit each trigger to its shard once per chunk, with its document count.

    Other documents in the chunk that contain the trigger are already known to share it. They are emitted with a count
    of zero and partitioned by document id.
    """
    content = RaggedArray.from_binary(batch["text"])
    phrases = parser.parse(content)
    hashes = RollingHash(content.values).between(
        phrases.triggers, phrases.triggers + parser.trigger_bytes
    )
    order = np.argsort(hashes, kind="stable")
    distinct = order[run_offsets(hashes[order], phrases.rows[order])[:-1]]
    hashes = hashes[distinct]
    doc_ids = batch["doc_id"].to_numpy()[phrases.rows[distinct]]
    group_offsets = run_offsets(hashes)
    doc_counts = np.zeros(len(hashes), np.int32)
    doc_counts[group_offsets[:-1]] = np.diff(group_offsets)
    shard_keys = np.where(doc_counts > 0, hashes, splitmix64_mix(doc_ids))
    return _pack_by_shard(
        shard_keys, shards, doc_ids, hashes.astype(np.int32), doc_counts
    )


def _find_shared_triggers(shard: pa.Table, hot_documents: int) -> Columns:
    """Return each document's shared and hot triggers. A hash collision only causes an extra phrase to be sorted."""
    triggers = _unpack_field(shard, "triggers", np.int32)
    doc_counts = _unpack_field(shard, "documents", np.int32)
    totals = reduce_by_key(np.add, triggers, doc_counts.astype(np.int64))
    doc_ids, indices = _group_by_document(
        _unpack_field(shard, "doc_ids", np.int64), (totals > 1) | (doc_counts == 0)
    )
    shared = indices.with_values(triggers[indices.values])
    return (
        doc_ids,
        shared.to_lists(),
        shared.where(totals[indices.values] >= hot_documents).to_lists(),
    )


def _collect_hot_triggers(shared_triggers: DataFrame) -> np.ndarray:
    chunk_counts = (
        shared_triggers.select(F.explode("hot_triggers").alias("trigger"))
        .groupBy("trigger")
        .count()
    )
    top_rows = (
        chunk_counts.orderBy(F.desc("count"), "trigger")
        .limit(MAX_HOT_TRIGGERS)
        .collect()
    )
    return np.array([row.trigger for row in top_rows], np.int32)


def _partition_phrases(
    batch: pa.RecordBatch,
    parser: PrefixFreeParser,
    shards: int,
    hot_triggers: np.ndarray,
) -> Columns:
    """Emit the phrases of shared triggers to their shards, with enough trailing context to compare their suffixes.

    An excerpt that also occurs in an earlier document of this chunk is a known duplicate (``settled``). It is emitted
    without its bytes and partitioned by document id.
    """
    content = RaggedArray.from_binary(batch["text"])
    hasher = RollingHash(content.values)
    phrases = parser.parse(content)
    hashes = hasher.between(phrases.triggers, phrases.triggers + parser.trigger_bytes)
    is_shared = np.isin(hashes.astype(np.int32), batch["triggers"].flatten().to_numpy())
    hashes = hashes[is_shared]
    is_hot = np.isin(hashes.astype(np.int32), hot_triggers)
    phrases, parent_indices = phrases.take(is_shared).split(is_hot)

    doc_ids = batch["doc_id"].to_numpy()[phrases.rows]
    sizes = phrases.counts + parser.depth - 1
    excerpt_hashes = hasher.between(phrases.starts, phrases.starts + sizes)
    is_duplicate = doc_ids > reduce_by_key(np.minimum, excerpt_hashes, doc_ids)
    shard_keys = np.select(
        [is_duplicate, is_hot[parent_indices]],
        [splitmix64_mix(doc_ids), excerpt_hashes],
        hashes[parent_indices],
    )
    excerpts = _ByteSlices(
        content.values, phrases.starts, np.where(is_duplicate, 0, sizes)
    )
    return _pack_by_shard(
        shard_keys,
        shards,
        doc_ids,
        *_locate_phrases(phrases, content),
        is_duplicate,
        excerpts,
    )


def _locate_phrases(
    phrases: Phrases, content: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's offset within its text, its suffix count, and its trigger's offset within the phrase."""
    starts = phrases.starts - content.offsets[phrases.rows]
    trigger_offsets = phrases.triggers - phrases.starts
    return (
        starts.astype(np.int32),
        phrases.counts.astype(np.uint8),
        trigger_offsets.astype(np.uint8),
    )


def _find_repeats_in_shard(shard: pa.Table, parser: PrefixFreeParser) -> Columns:
    """Return the byte span covered by each phrase's repeated suffixes, encoded as ``start << 32 | end``.

    A phrase's suffix count is less than the minimum repeat length, so its repeats always merge into a single span.
    """
    doc_ids = _unpack_field(shard, "doc_ids", np.int64)
    is_duplicate = _unpack_field(shard, "settled", np.bool_)
    starts = _unpack_field(shard, "starts", np.int32).astype(np.int64)
    counts, trigger_offsets = (
        _unpack_field(shard, name, np.uint8).astype(np.int64)
        for name in ("counts", "leads")
    )
    ends = starts + counts + parser.depth - 1

    is_pending = ~is_duplicate
    excerpts = RaggedArray.from_lengths(
        _unpack_field(shard, "excerpts", np.uint8), (ends - starts)[is_pending]
    )
    keys = parser.suffix_keys(excerpts, trigger_offsets[is_pending])
    suffix_doc_ids = doc_ids[is_pending][keys.owners]
    positions = keys.with_values(expand_ranges(starts[is_pending], keys.lengths))
    repeated = positions.where(
        suffix_doc_ids > reduce_by_key(np.minimum, keys.values, suffix_doc_ids)
    )
    starts[is_pending] = repeated.reduce(np.minimum)
    ends[is_pending] = repeated.with_values(repeated.values + parser.depth).reduce(
        np.maximum
    )

    doc_ids, indices = _group_by_document(doc_ids, ends > starts)
    return (
        doc_ids,
        indices.with_values(((starts << 32) | ends)[indices.values]).to_lists(),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    content = RaggedArray.from_binary(batch["text"])
    repeats = batch["repeats"].flatten().to_numpy()
    text_offsets = np.repeat(
        content.offsets[:-1], batch["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(content.values) + 1, np.int32)
    np.add.at(coverage_deltas, text_offsets + (repeats >> 32), np.int32(1))
    np.add.at(coverage_deltas, text_offsets + (repeats & 0xFFFFFFFF), np.int32(-1))
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    runs = find_true_runs(content.with_values(is_removed))
    removed_bytes = RaggedArray(runs.ends - runs.starts, runs.offsets).reduce(np.add)
    remaining = RaggedArray.from_lengths(
        content.values[~is_removed], content.lengths - removed_bytes
    )
    return (
        batch["doc_id"],
        content.lengths,
        to_span_array(runs, content),
        remaining.to_binary(),
    )


@dataclass(frozen=True)
class _ByteSlices:
    """Possibly overlapping byte slices, copied lazily once their output order is known."""

    content: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, order: np.ndarray) -> RaggedArray:
        sizes = self.sizes[order]
        width = self.sizes.max(initial=1)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.content, (0, width)), width
        )
        return RaggedArray.from_lengths(
            windows[self.starts[order]][np.arange(width) < sizes[:, None]], sizes
        )


def _pack_by_shard(
    shard_keys: np.ndarray, shards: int, *fields: np.ndarray | _ByteSlices
) -> Columns:
    """Return one row per shard, with each field of its records packed into a single binary value."""
    shard_ids = ((shard_keys >> 32) % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])

    def pack(field: np.ndarray | RaggedArray) -> pa.Array:
        packed = (
            RaggedArray(field.values, field.offsets[offsets])
            if isinstance(field, RaggedArray)
            else RaggedArray(field, offsets)
        )
        return packed.to_binary()

    return [
        shard_ids[order[offsets[:-1]]].astype(np.int64),
        *(pack(field.take(order)) for field in fields),
    ]


def _unpack_field(shard: pa.Table, name: str, dtype: type) -> np.ndarray:
    return RaggedArray.from_binary(shard[name], dtype).values


def _group_by_document(
    doc_ids: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Group the records selected by ``mask``, returning the distinct document ids and the record indices of each."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(doc_ids[indices], kind="stable")]
    offsets = run_offsets(doc_ids[indices])
    return doc_ids[indices[offsets[:-1]]], RaggedArray(indices, offsets)
