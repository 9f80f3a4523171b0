"""Detect documents that contain benchmark items, even when an item's passages are reordered or edited.

Documents are joined to items on shared token n-grams (seeds), and candidate pairs are verified with greedy string
tiling. Items are broadcast in blocks sized by bytes, so the corpus is never shuffled and no seed can become a hot key.
A benchmark larger than one block costs one extra corpus scan per additional block.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import select_id_and_text, row_as_struct
from storepulse.llm.tasks import Columns, map_texts
from storepulse.llm.tiling import SeedIndex, greedy_tiles
from storepulse.llm.words import hash_normalized_words
from storepulse.sources.storage import materialize

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)
_BYTES_PER_ITEM = 16


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if tiles of ``min_match`` tokens or more cover ``min_coverage`` of an item."""

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 8 << 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each benchmark ``(item_id, text)`` found in a document.

    Tokens are case-insensitive runs of letters and digits. Null and empty texts never match, nor do items with fewer
    than ``min_match`` tokens, which are too short to indicate contamination. Duplicate items count once.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / rule.block_bytes)
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (
        items.where(item_block_id == block_id).distinct().toArrow()
        for block_id in range(n_blocks)
    )
    return reduce(
        DataFrame.union,
        (_scan(select_id_and_text(docs), block, rule) for block in blocks),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage)`` with each document's highest-coverage item.

    Ties go to the smallest ``item_id``. A clean document has a null ``item_id`` and a coverage of 0. Rows with the
    same ``doc_id``, including null, are aggregated into one row.
    """
    item_coverage = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("of"))
    )
    doc_matches = item_coverage.groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("of"), "item_id")).alias("item_id"),
        F.max("of").alias("coverage"),
    )
    doc_ids = select_id_and_text(docs).select("doc_id").distinct()
    report = doc_ids.join(
        doc_matches, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    ).fillna(0, ["n_items", "coverage"])
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows whose own text is uncontaminated, with all columns, regardless of their ids."""
    # Use a hash of id and text as the join key, so rows with duplicate or null ids are still distinguished.
    keyed_docs = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), "text", row_as_struct()
    )
    return keyed_docs.join(
        find_benchmark_matches(keyed_docs, benchmark, rule).select("doc_id"),
        "doc_id",
        "left_anti",
    ).select("row.*")


def _scan(texts: DataFrame, block: pa.Table, rule: ContaminationRule) -> DataFrame:
    index = SeedIndex(hash_normalized_words(block["text"]), rule.min_match)
    item_ids = block["item_id"].to_pylist()

    def match_batch(batch: pa.RecordBatch) -> Columns:
        tokens = hash_normalized_words(batch["text"])
        matches = []
        for doc_idx, item_idx in index.candidates(tokens, rule.min_coverage):
            tiles = greedy_tiles(index.items[item_idx], tokens[doc_idx], rule.min_match)
            coverage = sum(tile.length for tile in tiles) / len(index.items[item_idx])
            if coverage >= rule.min_coverage:
                matches.append(
                    (
                        batch["doc_id"][doc_idx].as_py(),
                        item_ids[item_idx],
                        coverage,
                        sorted(tiles),
                    )
                )
        return [[match[column] for match in matches] for column in range(4)]

    return materialize(map_texts(texts, match_batch, _MATCHES_SCHEMA))
