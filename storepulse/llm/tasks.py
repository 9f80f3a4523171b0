"""Helpers for running NumPy code on executors over size-limited chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import storepulse
from storepulse.llm.arrays import lengths_to_offsets, run_offsets
from storepulse.sources.storage import create_scratch_dir, write_file

Columns = Sequence[np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the input text, so this keeps task memory to tens of megabytes.
CHUNK_BYTES = 1 << 19

_BYTES_PER_ROW = 64
_ARCHIVE_NAME = "storepulse-tasks.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows with about ``chunk_bytes`` of ``text``. Texts are never split."""
    return map_batches(
        df, lambda batch: map(func, iter_chunks(batch, chunk_bytes)), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to every Arrow batch. It must yield columns in ``schema`` order."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must choose keys that keep group sizes bounded."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def iter_chunks(
    batch: pa.RecordBatch | pa.Table, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield consecutive slices of rows with about ``chunk_bytes`` of ``text`` each."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    return (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    with _DISTRIBUTION_LOCK:
        _distribute_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so they do not need it installed."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(storepulse.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{create_scratch_dir(spark)}/{_ARCHIVE_NAME}"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
