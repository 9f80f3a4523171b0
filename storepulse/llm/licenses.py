"""License notice detection using MinHash LSH over sliding windows, with built-in Spark functions only.

Texts are split into overlapping windows of word bigrams. Templates that share an LSH band with a window become
candidates, which are verified by computing the exact containment of the template's bigrams in the surrounding words.
All of this runs map-side during the corpus scan, so only verified matches are shuffled.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.documents import select_id_and_text
from storepulse.llm.expressions import bind_once, index_range
from storepulse.llm.license_templates import TEMPLATES, LicenseTemplate
from storepulse.sources.storage import materialize

# Templates are broadcast in groups of about this many characters. Each group costs one corpus scan.
TEMPLATE_GROUP_CHARS = 100_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MIN_TEMPLATE_SHINGLES = 2


@dataclass(frozen=True)
class WindowBanding:
    """LSH settings: a window of ``2 * stride`` bigrams every ``stride`` words, with ``rows`` minhashes per band.

    Any run of ``stride`` consecutive template bigrams in a text falls within one window. That window has a Jaccard
    similarity of at least 1/3 to a template window, or ``1 / stride`` if the template has only three words. The number
    of bands is chosen so that the probability of missing such a run is at most ``miss_rate``.
    """

    stride: int = 3
    rows: int = 2
    miss_rate: float = 1e-3

    @property
    def width(self) -> int:
        """The number of bigrams per window."""
        return 2 * self.stride

    @property
    def bands(self) -> int:
        """The number of bands: 59 with the defaults."""
        similarity = min(1 / 3, _MIN_TEMPLATE_SHINGLES / self.width)
        return math.ceil(math.log(self.miss_rate) / math.log(1 - similarity**self.rows))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    banding: WindowBanding = WindowBanding(),
) -> DataFrame:
    """Return ``(doc_id, licenses, notices)`` with each document's sorted licenses and the matching notices.

    A notice is ``(license, containment, first_word, last_word)``. ``containment`` is the fraction of a template's
    bigrams found around that position, ignoring case and punctuation. Only the best match per template is reported.
    When matches overlap, the one with higher containment is kept; ties keep both.

    A null or empty text has no licenses. Rows with the same ``doc_id``, including null, are merged into one output row.
    """
    texts = select_id_and_text(docs)
    tables = (
        _build_template_table(docs.sparkSession, group)
        for group in _group_templates(templates)
    )
    matches = reduce(
        DataFrame.union,
        (_match_templates(texts, table, banding, min_containment) for table in tables),
    )
    notices = _select_best_notices(matches).withColumnRenamed("doc_id", "matched_id")
    joined = (
        texts.select("doc_id")
        .distinct()
        .join(notices, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left")
    )
    notices_col = F.coalesce("notices", F.array())
    return joined.select(
        "doc_id",
        F.array_distinct(notices_col["license"]).alias("licenses"),
        notices_col.alias("notices"),
    )


def _group_templates(
    templates: Sequence[LicenseTemplate],
) -> list[list[tuple[int, str, str]]]:
    if (
        not templates
        or max(len(template.text) for template in templates) > TEMPLATE_GROUP_CHARS
    ):
        raise ValueError(
            f"give one or more templates of at most {TEMPLATE_GROUP_CHARS} characters"
        )
    groups, total_chars = {}, 0
    for template_id, template in enumerate(templates):
        groups.setdefault(total_chars // TEMPLATE_GROUP_CHARS, []).append(
            (template_id, *template)
        )
        total_chars += len(template.text)
    return list(groups.values())


def _build_template_table(
    spark: SparkSession, group: list[tuple[int, str, str]]
) -> DataFrame:
    columns = ("template", "license", "text")
    rows = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
            for row in group
        )
    )
    table = materialize(
        _with_shingles(spark.range(1, numPartitions=1).select(F.inline(rows)))
    )
    if not table.where(F.size("shingles") < _MIN_TEMPLATE_SHINGLES).isEmpty():
        raise ValueError("a license template needs at least three words")
    return table


def _match_templates(
    texts: DataFrame,
    templates: DataFrame,
    banding: WindowBanding,
    min_containment: float,
) -> DataFrame:
    lsh_index = (
        _compute_band_keys(templates, banding, step=1)
        .select("band_key", "template")
        .distinct()
    )
    template_lookup = templates.select(
        "template",
        "license",
        F.size("words").alias("length"),
        F.col("shingles").alias("template_shingles"),
        F.array_distinct(_word_bigrams(F.col("words"))).alias("template_pairs"),
    )
    windows = _compute_band_keys(_with_shingles(texts), banding, step=banding.stride)
    band_hits = windows.join(F.broadcast(lsh_index), "band_key").join(
        F.broadcast(template_lookup), "template"
    )

    # Filter out windows that share only a common bigram such as "of the" before extracting their context.
    overlap = sum(
        F.array_contains("template_shingles", F.col(name)).cast("int")
        for name in _shingle_column_names(banding)
    )
    lookahead = F.col("length") + banding.width
    context_start = F.greatest(F.col("start") - F.col("length"), F.lit(0))
    candidates = band_hits.where(
        overlap >= F.least(F.lit(banding.stride), F.col("length") - 1)
    ).select(
        "doc_id",
        "template",
        "license",
        "template_pairs",
        context_start.alias("origin"),
        F.slice(
            "words", context_start + 1, F.col("start") - context_start + lookahead
        ).alias("surroundings"),
    )
    match_cols = F.inline(
        F.array(bind_once(_word_bigrams(F.col("surroundings")), _compute_containment))
    )
    return candidates.select("doc_id", "template", "license", match_cols).where(
        F.col("containment") >= min_containment
    )


def _compute_containment(pairs: Column) -> Column:
    def build_match(shared_pairs: Column) -> Column:
        positions = F.transform(
            shared_pairs, lambda pair: F.col("origin") + F.array_position(pairs, pair)
        )
        return F.struct(
            (F.size(shared_pairs) / F.size("template_pairs")).alias("containment"),
            (F.array_min(positions) - 1).alias("first_word"),
            F.array_max(positions).alias("last_word"),
        )

    return bind_once(F.array_intersect("template_pairs", pairs), build_match)


def _select_best_notices(matches: DataFrame) -> DataFrame:
    """Keep the best notice per document and template, then drop those that overlap a better match.

    Keeping one per template bounds the array size however often a text repeats a notice.
    """
    notice = F.struct("license", "containment", "first_word", "last_word")
    best = F.min_by(notice, F.struct(-F.col("containment"), "first_word", "last_word"))
    per_template = matches.groupBy("doc_id", "template").agg(best.alias("notice"))
    per_doc = per_template.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("notice")).alias("notices")
    )

    def has_better_overlap(candidate: Column) -> Column:
        def is_better_overlap(other: Column) -> Column:
            overlaps = (other.first_word <= candidate.last_word) & (
                candidate.first_word <= other.last_word
            )
            return overlaps & (other.containment > candidate.containment)

        return F.exists("notices", is_better_overlap)

    return per_doc.withColumn(
        "notices", F.filter("notices", lambda candidate: ~has_better_overlap(candidate))
    )


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` and ``shingles``, the 32-bit hashes of its word bigrams."""
    words = F.col("words")
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    ).drop("text")
    hashes = F.transform(
        index_range(F.size(words) - 1),
        lambda i: F.hash(words[i], words[i + 1]).cast("long"),
    )
    return tokenized.withColumn("shingles", hashes)


def _word_bigrams(words: Column) -> Column:
    def build_bigrams(tokens: Column) -> Column:
        return F.transform(
            index_range(F.size(tokens) - 1),
            lambda i: F.concat_ws(" ", tokens[i], tokens[i + 1]),
        )

    return bind_once(words, build_bigrams)


def _shingle_column_names(banding: WindowBanding) -> list[str]:
    return [f"shingle_{i}" for i in range(banding.width)]


def _compute_band_keys(df: DataFrame, banding: WindowBanding, step: int) -> DataFrame:
    """Return one row per window and band. Shingles are separate columns so that minhashing can use Spark codegen."""
    shingles = F.col("shingles")
    start = F.col("start")
    shingle_cols = _shingle_column_names(banding)
    last_idx = F.size(shingles) - 1
    starts = index_range(
        F.least(last_idx, F.greatest(last_idx - banding.width + step + 1, F.lit(1))),
        step,
    )
    windows = df.withColumn("start", F.explode(starts)).withColumns(
        {
            name: F.coalesce(F.get(shingles, F.least(start + i, last_idx)), F.lit(0))
            for i, name in enumerate(shingle_cols)
        }
    )

    # Multiplying by an odd number permutes the 32-bit hashes, and the product fits in 64 bits.
    rng = random.Random(0)
    multipliers = [
        [rng.randrange(1 << 30, 1 << 31) | 1 for _ in range(banding.bands)]
        for _ in range(banding.rows)
    ]
    factors = {
        f"factor_{row}": F.lit(values)[F.col("band")].cast("long")
        for row, values in enumerate(multipliers)
    }
    banded = windows.withColumn(
        "band", F.explode(F.lit(list(range(banding.bands))))
    ).withColumns(factors)
    minhashes = (
        F.least(
            *((F.col(c) * F.col(factor)).bitwiseAND(0xFFFFFFFF) for c in shingle_cols)
        )
        for factor in factors
    )
    return banded.withColumn("band_key", F.xxhash64(*minhashes))
