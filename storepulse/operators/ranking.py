"""Top-N leaderboards, leaderboard changelogs and text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import add_duration, format_utc_timestamp
from storepulse.operators.windows import (
    WINDOW_RANGE_COLUMNS,
    Windows,
    explode_windows,
    sum_into_spans,
)

RANK_KEY_COLUMNS = ("window_end", "row_num")


def top_n(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``row_num``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies the limit before the
    shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    if n < 1:
        raise ValueError("the number of rows to keep must be at least 1")
    row_num = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return df.withColumn("row_num", row_num).where(F.col("row_num") <= n)


def rank_spans(
    spans: DataFrame,
    windows: Windows,
    key: str,
    n: int,
    score: str = "cnt",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys per window by ``score``, breaking ties by ascending key.

    A span outranked by ``n`` others with the same window range can never reach the top ``n``. Pruning those first
    makes the cost of exploding spans into windows independent of the number of keys.
    """
    order_cols = [F.desc(score), F.asc(key)]
    candidates = top_n(spans, [*WINDOW_RANGE_COLUMNS, *within], order_cols, n).drop(
        "row_num"
    )
    return top_n(
        explode_windows(candidates, windows), ["window_end", *within], order_cols, n
    )


def leaderboards(
    panes: DataFrame, windows: Windows, key: str, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Rank pane counts per sliding window, as ``(window_end, *within, row_num, key, cnt)``."""
    spans = sum_into_spans(panes, windows, [key, *within])
    return rank_spans(spans, windows, key, n, within=within).select(
        "window_end", *within, "row_num", key, "cnt"
    )


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Cancel out adds and retractions (``is_add``) of identical rows and return the net changes."""
    data_cols = [name for name in changelog.columns if name != "is_add"]
    net_count = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return (
        changelog.groupBy(*data_cols)
        .agg(net_count.alias("balance"))
        .where(F.col("balance") != 0)
        .select(*data_cols, (F.col("balance") > 0).alias("is_add"))
    )


def diff_to_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the adds and retractions that turn ``old_df`` into ``new_df``."""
    return compact_changelog(
        old_df.withColumn("is_add", F.lit(False)).unionByName(
            new_df.withColumn("is_add", F.lit(True))
        )
    )


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return the rows that remain after applying all adds and retractions."""
    return compact_changelog(changelog).where("is_add").drop("is_add")


def build_window_changelog(rankings: DataFrame, windows: Windows) -> DataFrame:
    """Return the adds and retractions between consecutive windows' leaderboards, keyed by the later window."""
    effective_window_end = F.when(F.col("is_add"), F.col("window_end")).otherwise(
        add_duration("window_end", windows.slide)
    )
    return compact_changelog(
        rankings.withColumn("is_add", F.explode(F.lit([True, False]))).withColumn(
            "window_end", effective_window_end
        )
    )


def find_rank_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the new or changed ranks in ``new_df``, with the previous values as ``old_<key>`` and ``old_cnt``."""
    old_key = f"old_{key}"
    old_ranks = old_df.select(
        *RANK_KEY_COLUMNS, F.col(key).alias(old_key), F.col("cnt").alias("old_cnt")
    )
    is_unchanged = F.col(old_key).eqNullSafe(F.col(key)) & F.col("old_cnt").eqNullSafe(
        F.col("cnt")
    )
    return (
        new_df.join(old_ranks, list(RANK_KEY_COLUMNS), "left")
        .where(~is_unchanged)
        .select(*RANK_KEY_COLUMNS, old_key, "old_cnt", key, "cnt")
    )


def format_ranking_reports(
    rankings: DataFrame, key: str, key_label: str, count_label: str
) -> DataFrame:
    """Format one ``report`` per window: a header with the window end in UTC, then one line per rank."""
    line = F.concat(
        F.lit("No."),
        F.col("row_num").cast("string"),
        F.lit(f": {key_label} = "),
        F.col(key).cast("string"),
        F.lit(f" {count_label} = "),
        F.col("cnt").cast("string"),
    )
    lines = F.sort_array(
        F.collect_list(F.struct("row_num", line.alias("line")))
    ).getField("line")
    header = F.concat(F.lit("window end: "), format_utc_timestamp("window_end"))
    return rankings.groupBy("window_end").agg(
        F.concat_ws("\n", header, lines).alias("report")
    )
