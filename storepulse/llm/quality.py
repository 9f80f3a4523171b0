"""Text quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Each signal is summarized per language and source in a DDSketch (Masson et al., 2019), a histogram with logarithmic
buckets. Sketches merge by addition, so thresholds are independent of partitioning and task retries, and a small group
can fall back to the merged sketch for its language or for the whole corpus.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.documents import row_as_struct
from storepulse.llm.expressions import bind_once, index_range
from storepulse.llm.words import WORD_PATTERN, split_words
from storepulse.sources.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Buckets grow by 2%, so the relative quantile error is at most 1%. Values below the floor are clamped to it.
_BUCKET_GROWTH = 1.02
_BUCKET_FLOOR = 1e-4
_WINDOW_WORDS = 3
_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. Its outlier fences are at least ``slack`` from the quartiles, even if the IQR is zero."""

    name: str
    numerator: str
    denominator: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", slack=2.0, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", slack=0.1),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", slack=0.4),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", slack=0.4),
)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules for all texts, plus outlier fences ``spread`` interquartile ranges beyond each group's quartiles.

    A group with fewer than ``min_group`` texts falls back to its language's fences, or to the corpus-wide fences if
    the language also has too few texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spread: float = 3.0
    min_group: int = 50
    signals: Sequence[QualitySignal] = SIGNALS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``(doc_id, *COUNT_COLUMNS, base_failed, kept, outliers)`` for each row.

    ``outliers`` lists the signals that fall outside their fences. Fence bounds are inclusive.

    Every row is evaluated and counted, including duplicates and rows with a null ID. A null text has no words and
    fails the base rules. A null ``lang`` or ``source`` is treated as a regular grouping value.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return (
        _apply_quality_rules(docs, row_as_struct(), rules).where("kept").select("row.*")
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of :data:`COUNT_COLUMNS` and ``n_lines``. Only lines containing a word are counted."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )


def build_signal_sketches(
    text_counts: DataFrame, signals: Sequence[QualitySignal]
) -> DataFrame:
    """Return sketches as ``(lang, source, signal, bucket, texts)``. Union sketches of multiple inputs to merge them."""
    signal_values = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value().alias("value"))
            for signal in signals
        )
    )
    bucket = F.round(
        F.log(F.greatest("value", F.lit(_BUCKET_FLOOR))) / math.log(_BUCKET_GROWTH)
    ).cast("int")
    observations = text_counts.select(*_GROUP_COLUMNS, F.inline(signal_values)).where(
        F.col("value").isNotNull()
    )
    return observations.groupBy(*_GROUP_COLUMNS, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("texts")
    )


def compute_iqr_fences(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(group, fences)``, with a map from signal to ``(low, high)`` for each ``(lang, source)`` struct."""
    keyed_sketches = sketches.withColumns(
        {"group": F.struct(*_GROUP_COLUMNS), "language": F.struct("lang")}
    )
    quartiles_by_level = (
        _estimate_quartiles(keyed_sketches, ["group", "language"], "of_group")
        .join(
            _estimate_quartiles(keyed_sketches, ["language"], "of_language"),
            ["language", "signal"],
        )
        .join(_estimate_quartiles(keyed_sketches, [], "of_corpus"), "signal")
    )
    eligible_quartiles = (
        F.when(F.col(name).texts >= rules.min_group, F.col(name))
        for name in ("of_group", "of_language")
    )
    selected_quartiles = quartiles_by_level.select(
        "group",
        "signal",
        F.coalesce(*eligible_quartiles, "of_corpus").alias("quartiles"),
    )
    q1 = F.col("quartiles.first")
    q3 = F.col("quartiles.third")
    min_margin = F.coalesce(
        *(
            F.when(F.col("signal") == signal.name, signal.slack)
            for signal in rules.signals
        )
    )
    margin = F.greatest(rules.spread * (q3 - q1), min_margin)
    fence = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    return selected_quartiles.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("signal", fence))).alias("fences")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    group_cols = [F.col(name).cast("string") for name in _GROUP_COLUMNS]
    text_counts = materialize(
        docs.select(
            passthrough_col,
            *group_cols,
            F.inline(F.array(compute_text_counts(F.col("text"))))
        )
    )
    fences = materialize(
        compute_iqr_fences(
            materialize(build_signal_sketches(text_counts, rules.signals)), rules
        )
    )

    def name_if_outlier(signal: QualitySignal) -> Column:
        fence = F.col("fences")[signal.name]
        value = signal.value()
        return F.when(
            (value > fence.high) | (F.lit(signal.two_sided) & (value < fence.low)),
            signal.name,
        )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        text_counts.join(fences, F.struct(*_GROUP_COLUMNS) == F.col("group"), "left")
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "outliers", F.array_compact(F.array(*map(name_if_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _estimate_quartiles(
    sketches: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Merge sketches by key and estimate quartiles. The window functions are cheap because there are few buckets."""
    keys = [*keys, "signal"]
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("texts").alias("texts"))
    sketch_window = Window.partitionBy(*keys)
    cdf = merged.withColumn(
        "rank",
        F.sum("texts").over(sketch_window.orderBy("bucket"))
        / F.sum("texts").over(sketch_window),
    )

    def quantile(probability: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_GROWTH),
            F.min(F.when(F.col("rank") >= probability, F.col("bucket"))),
        )

    summary = F.struct(
        F.sum("texts").alias("texts"),
        quantile(0.25).alias("first"),
        quantile(0.75).alias("third"),
    )
    return cdf.groupBy(*keys).agg(summary.alias(output_col))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting 32-bit hashes narrows the search to a few candidates, which are then sorted by text to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = index_range(F.size(words) - _WINDOW_WORDS + 1)
    candidates = _filter_duplicate_keys(
        F.transform(starts, pack_hash_and_start), lambda entry: F.shiftright(entry, 32)
    )
    repeated_ngrams = _filter_duplicate_keys(
        F.transform(candidates, to_ngram_struct), lambda entry: entry["window"]
    )
    covered_positions = F.transform(
        repeated_ngrams,
        lambda entry: F.sequence(entry["start"], entry["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), keep_adjacent_duplicates)
