"""Near-duplicate clustering using MinHash LSH with tensored banding. Every edge is verified on full shingle sets.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialized. Instead, documents are
partitioned into tiles of bounded size, and each tile emits only a spanning forest of its similarity edges. Two passes
cover all candidates:

1. Each document is assigned to a tile of its leader, the lowest document ID it collides with. This resolves nearly
   all buckets.
2. A bucket is unresolved if its members span multiple components and were not all compared in one tile. Documents
   sharing its left half key form a pool, in which members outside the largest component are compared with all other
   members, block by block.

The cost of a duplicate group is therefore linear in its size, however large the group is.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray
from storepulse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    dedup_priority,
    row_as_struct,
)
from storepulse.llm.minhash import (
    TensoredBanding,
    build_shingle_sets,
    find_similarity_edges,
    contract_to_star_edges,
)
from storepulse.llm.tasks import Columns, map_groups, map_texts
from storepulse.operators.graphs import connected_components
from storepulse.sources.storage import materialize


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and partition size limits for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent.

    A tile holds two blocks of about ``block_shingles`` shingles or ``block_documents`` documents, whichever is reached
    first, and each task contracts about ``part_links`` edges. These limits affect partitioning only, not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    banding: TensoredBanding = TensoredBanding()
    block_shingles: int = 1 << 17
    block_documents: int = 512
    part_links: int = 500_000

    def block_share(self) -> Column:
        """Return the fraction of a block's capacity that a document uses."""
        return F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_documents)
        )


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, labeling each document with the lowest ID in its component.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle yields a single
    shingle. A null or blank text has no shingles and matches nothing. Rows with a null ``doc_id`` are dropped, and
    rows with the same ``doc_id`` are deduplicated, keeping the longest text.
    """
    texts = select_id_and_text(docs, dedup_priority())
    signatures = _with_canonical_ids(_compute_signatures(texts, rule))
    candidates = materialize(
        _filter_shared_half_keys(
            signatures.where(F.col("doc_id") == F.col("original")), rule
        )
    )
    shingle_sets = materialize(
        _build_candidate_shingle_sets(texts, _assign_leaders(candidates), rule)
    )

    first_pass = _find_verified_components(_assign_leader_tiles(shingle_sets), rule)
    second_pass = _find_verified_components(
        _build_unresolved_tiles(
            _find_unresolved_pool_members(candidates, shingle_sets, first_pass),
            shingle_sets,
        ),
        rule,
    )
    components = materialize(
        second_pass.union(
            _relabel(first_pass.toDF("member", "node"), second_pass).select(
                "member", "node"
            )
        )
    )

    doc_nodes = signatures.select(
        "doc_id", "n_shingles", F.col("original").alias("node")
    )
    return _relabel(doc_nodes, components).select(
        "doc_id",
        "n_shingles",
        F.col("node").alias("component_id"),
        (F.col("node") == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep the lowest-ID row of each cluster, with all columns. Rows with a null ``doc_id`` are always retained."""
    retained_ids = cluster_near_duplicates(docs, rule).where("kept").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), dedup_priority(), row_as_struct())
    deduplicated = deduplicate_by_id(
        rows.join(retained_ids, "doc_id", "left_semi"), F.col("row").cast("string")
    )
    return deduplicated.select("row.*").union(docs.where(F.col("doc_id").isNull()))


def _compute_signatures(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets[row])
            for row in range(len(shingle_sets))
        ]
        return (
            batch["doc_id"],
            batch["precedence"],
            shingle_sets.lengths,
            digests,
            rule.banding.half_keys(shingle_sets).to_lists(),
        )

    schema = "doc_id bigint, precedence bigint, n_shingles bigint, digest binary, halves array<bigint>"
    return materialize(
        deduplicate_by_id(map_texts(texts, compute_batch_signatures, schema))
    )


def _with_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Add ``original``, the lowest ID with the same shingle set, which represents its exact duplicates downstream."""
    by_digest = signatures.where(F.col("n_shingles") > 0).groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    ).where(F.col("copies") > 1)
    joined = signatures.join(materialize(duplicate_groups), "digest", "left")
    return materialize(
        joined.select(
            "doc_id",
            "n_shingles",
            "halves",
            F.coalesce("original", "doc_id").alias("original"),
        )
    )


def _filter_shared_half_keys(
    canonical_docs: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Keep only half keys shared by multiple documents, since a unique half key cannot produce an LSH collision."""
    half_keys = canonical_docs.select(
        "doc_id", rule.block_share().alias("share"), F.explode("halves").alias("half")
    )
    shared_keys = materialize(
        half_keys.groupBy("half").count().where(F.col("count") > 1).select("half")
    )
    is_left = F.col("half") % 2 == 0
    return (
        half_keys.join(shared_keys, "half", "left_semi")
        .groupBy("doc_id", "share")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
        .where((F.size("lefts") > 0) & (F.size("rights") > 0))
    )


def _build_lsh_entries(candidates: DataFrame) -> DataFrame:
    """Return one row per document and LSH table, keyed by the hash of a left and a right half key."""
    half_key_pairs = candidates.withColumn("left", F.explode("lefts")).withColumn(
        "right", F.explode("rights")
    )
    return half_key_pairs.withColumn("key", F.xxhash64("left", "right"))


def _assign_leaders(candidates: DataFrame) -> DataFrame:
    """Return each colliding document's ``leader`` and the number of ``tiles`` needed for that leader's group."""
    entries = _build_lsh_entries(candidates)
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    leaders = materialize(buckets.where(F.col("members") > 1).drop("members"))
    assignments = materialize(
        entries.join(leaders, "key")
        .groupBy("doc_id", "share")
        .agg(F.min("leader").alias("leader"))
    )
    oversized_groups = materialize(
        assignments.groupBy("leader")
        .agg(F.ceil(F.sum("share")).alias("tiles"))
        .where("tiles > 1")
    )
    return (
        assignments.join(oversized_groups, "leader", "left")
        .fillna(1, ["tiles"])
        .drop("share")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, leader_assignments: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
        return (
            batch["doc_id"],
            batch["leader"],
            batch["tiles"],
            shingle_sets.to_binary(),
        )

    schema = "doc_id bigint, leader bigint, tiles bigint, shingles binary"
    return map_texts(
        deduplicate_by_id(texts.join(leader_assignments, "doc_id")),
        shingle_batch,
        schema,
    )


def _leader_tile_key(seed: int) -> Column:
    return F.xxhash64(
        "leader", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("tiles"))
    )


def _assign_leader_tiles(shingle_sets: DataFrame) -> DataFrame:
    """Assign each document to up to two of its leader's tiles, so the overlap connects the tiles' spanning forests."""
    tile_key = F.explode(
        F.array_distinct(F.array(_leader_tile_key(0), _leader_tile_key(1)))
    )
    return shingle_sets.select(
        tile_key.alias("tile"), F.col("doc_id").alias("node"), "shingles"
    )


def _find_unresolved_pool_members(
    candidates: DataFrame, shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents under each unresolved bucket's ``left`` half key, with their component ID as ``node``."""
    tile_assignments = _relabel(
        shingle_sets.select(
            "doc_id", F.col("doc_id").alias("node"), _leader_tile_key(0).alias("home")
        ),
        components,
    )
    colliding_docs = materialize(candidates.join(tile_assignments, "doc_id"))
    is_unresolved = (F.min("node") != F.max("node")) & (F.min("home") != F.max("home"))
    buckets = (
        _build_lsh_entries(colliding_docs)
        .groupBy("left", "right")
        .agg(is_unresolved.alias("is_open"))
    )
    left_keys = colliding_docs.select(
        F.explode("lefts").alias("left"), "doc_id", "node", "share"
    )
    return materialize(
        left_keys.join(
            materialize(buckets.where("is_open").select("left")), "left", "left_semi"
        )
    )


def _build_unresolved_tiles(
    pool_members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Pair each block outside a pool's largest component (its core) with every other block in the pool.

    Core blocks are never paired with each other.
    """
    component_loads = pool_members.groupBy("left", "node").agg(
        F.sum("share").alias("load")
    )
    pools = component_loads.groupBy("left").agg(
        F.max(F.struct("load", "node"))["node"].alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    n_non_core_blocks = F.col("stray_blocks")
    n_core_blocks = F.col("core_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_core = F.col("node") == F.col("core")
    block_pairs = pool_members.join(materialize(pools), "left").select(
        "left",
        "doc_id",
        "node",
        F.when(in_core, n_non_core_blocks + F.pmod(doc_hash, n_core_blocks))
        .otherwise(F.pmod(doc_hash, n_non_core_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_core, n_non_core_blocks).otherwise(
                    n_non_core_blocks + n_core_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    tile_key = F.xxhash64(
        "left", F.least("block", "other"), F.greatest("block", "other")
    )
    tiles = block_pairs.where(F.col("block") != F.col("other")).select(
        tile_key.alias("tile"), "doc_id", "node"
    )
    return tiles.join(shingle_sets, "doc_id").select("tile", "node", "shingles")


def _find_verified_components(tiles: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return ``(node, component)`` for each node that verified edges connect to a lower node ID.

    Edges are split into partitions of bounded size, and each is contracted to star graphs. If there are multiple
    partitions, a distributed connected components pass merges the results.
    """

    def find_tile_edges(tile: pa.Table) -> Columns:
        return find_similarity_edges(
            tile["node"].to_numpy(),
            RaggedArray.from_binary(tile["shingles"], "uint64"),
            rule.percent,
        )

    def contract_partition(partition: pa.Table) -> Columns:
        return contract_to_star_edges(
            partition["a"].to_numpy(), partition["b"].to_numpy()
        )

    edges = materialize(
        map_groups(tiles, ["tile"], find_tile_edges, "a bigint, b bigint")
    )
    n_partitions = math.ceil(edges.count() / rule.part_links)
    if not n_partitions:
        return edges.toDF("node", "component")
    partitioned_edges = edges.withColumn(
        "part", F.pmod(F.hash("a"), F.lit(n_partitions))
    )
    star_edges = map_groups(
        partitioned_edges, ["part"], contract_partition, "a bigint, b bigint"
    )
    components = (
        connected_components(star_edges)
        if n_partitions > 1
        else star_edges.toDF("node", "component")
    )
    return materialize(components.where(F.col("node") != F.col("component")))


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("node", F.coalesce("component", "node"))
        .drop("component")
    )
