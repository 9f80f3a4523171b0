"""Read raw log lines as ``(seq, log_name, file_name, line)`` from the log lines table or from text files.

A location ending in ``.parquet`` is the log lines table, which contains all logs and already has ``seq``.
Any other location is a directory of text files for a single log.
"""

import math
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators.skew import (
    lookup_join,
    get_max_broadcast_bytes,
    estimate_size_bytes,
)
from storepulse.sources.storage import checkpoint_to_shared_dir, stream_files
from storepulse.sources.tables import LOG_LINES

_FILE_COLUMNS = ("file_name", "file_path")
_SPLIT_KEYS = ["file_path", "split_start"]


def is_line_table(location: str) -> bool:
    """Check whether a location is the log lines table rather than a directory of text files."""
    return location.rstrip("/").endswith(".parquet")


def read_log(spark: SparkSession, location: str, log_name: str) -> DataFrame:
    """Read all lines of one log."""
    if is_line_table(location):
        return LOG_LINES.read_path(spark, location).where(F.col("log_name") == log_name)
    return scan_text_files(spark, location).select(
        "seq", F.lit(log_name).alias("log_name"), "file_name", "line"
    )


def stream_logs(
    spark: SparkSession,
    locations: dict[str, str],
    table_files: int | None = None,
    text_files: int | None = None,
) -> DataFrame:
    """Read the named logs as one stream; ``table_files`` and ``text_files`` limit the files per micro-batch.

    Logs stored in the same table share one streaming source. Lines from text files have no ``seq`` yet; see
    :func:`add_line_numbers`.
    """
    streams = []
    for location in dict.fromkeys(locations.values()):
        log_names = [name for name in locations if locations[name] == location]
        if is_line_table(location):
            streams.append(
                LOG_LINES.stream_path(spark, location, table_files).where(
                    F.col("log_name").isin(log_names)
                )
            )
        elif len(log_names) == 1:
            text_df = stream_files(
                spark,
                location,
                "text",
                "value string",
                text_files,
                recursiveFileLookup=True,
            )
            streams.append(
                _with_file_metadata(text_df).withColumn("log_name", F.lit(log_names[0]))
            )
        else:
            raise ValueError(f"the logs {log_names} cannot share the folder {location}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def split_by_file_order(
    lines: DataFrame, location: str, files_per_chunk: int | None
) -> list[DataFrame]:
    """Split one log's lines in a micro-batch into chunks ordered by file name. Each chunk reads only its own files."""
    if is_line_table(location) or not files_per_chunk:
        return [lines]
    paths = [
        path for _, path in sorted(lines.select(*_FILE_COLUMNS).distinct().collect())
    ]
    text_df = _read_text(lines.sparkSession, location)
    return [
        text_df.where(F.col("file_path").isin(*chunk))
        for chunk in batched(paths, files_per_chunk)
    ]


def scan_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files under a directory as ``(seq, file_path, file_name, line_no, line)``.

    ``line_no`` is the 1-based line number within the file. ``seq`` orders all lines by file name, then line number.
    """
    lines, _ = add_line_numbers(_read_text(spark, directory))
    return lines.select("seq", "file_path", "file_name", "line_no", "line")


def add_line_numbers(lines: DataFrame, first_seq: int = 0) -> tuple[DataFrame, int]:
    """Add ``line_no`` and ``seq`` without shuffling the lines, and return the result with the next available ``seq``.

    Each task assigns consecutive IDs to the lines of an input split. A first scan counts the lines per split, and
    cumulative sums of those counts give the offsets that convert IDs to positions. If the offset table is too large
    to broadcast, the files are numbered in groups, each with its own offset table.
    """
    splits = checkpoint_to_shared_dir(_count_lines_per_split(lines))
    size_bytes, total_lines, n_files = splits.agg(
        estimate_size_bytes(splits), F.sum("n_lines"), F.count_distinct("file_path")
    ).first()
    broadcast_limit = get_max_broadcast_bytes(lines)
    if (size_bytes or 0) <= broadcast_limit:
        joined = _with_row_id(lines).join(
            F.broadcast(_compute_split_offsets(splits)), _SPLIT_KEYS, "left"
        )
        return _with_positions(joined, first_seq), first_seq + (total_lines or 0)

    file_key = F.struct(*_FILE_COLUMNS)
    partitioned_splits = splits.repartitionByRange(
        min(n_files, 2 * math.ceil(size_bytes / max(1, broadcast_limit))),
        *_FILE_COLUMNS,
    )
    file_groups = partitioned_splits.groupBy(F.spark_partition_id()).agg(
        F.min(file_key), F.max(file_key), F.sum("n_lines")
    )
    numbered_dfs = []
    for _, first_file, last_file, n_lines in sorted(file_groups.collect()):
        bounds = (
            F.struct(*(F.lit(bound[name]).alias(name) for name in _FILE_COLUMNS))
            for bound in (first_file, last_file)
        )
        group_lines = lines.where(file_key.between(*bounds))
        joined = lookup_join(
            _with_row_id(group_lines),
            _compute_split_offsets(_count_lines_per_split(group_lines)),
            _SPLIT_KEYS,
            "left",
        )
        numbered_dfs.append(_with_positions(joined, first_seq))
        first_seq += n_lines
    return reduce(DataFrame.unionByName, numbered_dfs), first_seq


def _read_text(spark: SparkSession, directory: str) -> DataFrame:
    return _with_file_metadata(spark.read.text(directory, recursiveFileLookup=True))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_name"),
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def _with_row_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def _count_lines_per_split(lines: DataFrame) -> DataFrame:
    splits = _with_row_id(lines).groupBy(*_FILE_COLUMNS, "split_start")
    return splits.agg(F.min("row_id").alias("first_id"), F.count("*").alias("n_lines"))


def _compute_split_offsets(splits: DataFrame) -> DataFrame:
    windows = {
        "in_file": Window.partitionBy("file_path").orderBy("split_start"),
        "in_group": Window.orderBy(*_FILE_COLUMNS, "split_start"),
    }
    offsets = {
        name: F.sum("n_lines").over(window) - F.col("n_lines")
        for name, window in windows.items()
    }
    return splits.withColumns(offsets).drop("file_name")


def _with_positions(joined: DataFrame, first_seq: int) -> DataFrame:
    position = F.col("row_id") - F.col("first_id")
    validated_position = F.when(
        position.between(0, F.col("n_lines") - 1), position
    ).otherwise(
        F.raise_error(
            "the log files, or their division among tasks, changed while they were read"
        )
    )
    positions = {
        "line_no": F.col("in_file") + validated_position + 1,
        "seq": F.col("in_group") + validated_position + first_seq,
    }
    return joined.withColumns(positions).drop(
        "row_id", "first_id", "n_lines", "in_file", "in_group"
    )
