"""Helpers for jobs that keep their state in Spark's state store as a streaming aggregation.

These jobs set no watermark. State is never evicted, so an event updates its window no matter how late it arrives.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import format_interval
from storepulse.sources.sinks import UpsertTable, with_window_date
from storepulse.sources.storage import cached
from storepulse.streaming.job import StreamJob
from storepulse.streaming.state import KeyedState


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key and add ``is_new``, which is true only in the micro-batch where a key first appears."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("batch_ts", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min("batch_ts") == F.max("batch_ts")).alias("is_new"), *agg_exprs
    )


def deduplicate_with_aggregates(
    stream: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, with ``agg_exprs`` computed over its rows in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and can control which values are kept.
    """
    return (
        aggregate_with_new_flag(stream, keys, *agg_exprs).where("is_new").drop("is_new")
    )


class WindowTable:
    """An output table with one row per ``window_end``, upserted as events arrive."""

    def __init__(self, job: StreamJob, name: str, schema: str) -> None:
        self._job, self._name = job, name
        partitioned_schema = f"{schema}, window_date date"
        self._table = UpsertTable(
            job.spark, job.path(name), partitioned_schema, ["window_end"], "window_date"
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read().drop("window_date")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace whole rows by ``window_end``."""
        with cached(with_window_date(df)) as updates:
            self._job.echo(self._name, updates.drop("window_date"))
            self._table.upsert(updates)

    def accumulate(
        self, parts: DataFrame, batch_id: int, **merge_exprs: Column
    ) -> DataFrame:
        """Merge a micro-batch's partial aggregates into the running aggregates, and return the updated windows."""
        value_schema = parts.select(*merge_exprs).schema.toNullable().toDDL()
        state = KeyedState(
            self._job,
            self._name,
            "window_end timestamp, window_date date",
            value_schema,
        )
        return state.update(with_window_date(parts), batch_id, **merge_exprs).select(
            "window_end", *merge_exprs
        )


def tumbling_window(size: timedelta) -> Column:
    """Return the ``window`` grouping key for tumbling windows over ``ts``."""
    return F.window("ts", format_interval(size))


def window_end() -> Column:
    """Return the end of the :func:`tumbling_window` grouping key as ``window_end``."""
    return F.col("window.end").alias("window_end")
