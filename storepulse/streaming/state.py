"""Job state persisted across micro-batches, in tables from which each batch reads only the data it affects.

Spark's keyed state processes all rows of a key in one task and is not flushed when a bounded input ends. Jobs that
depend on per-key event order, or whose windows overlap hundreds of times, therefore store their rows in tables and
run the regular batch plan over the keys and time ranges affected by each micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.times import DAY, to_micros, period_index, to_utc_date
from storepulse.sources.sinks import (
    UpsertTable,
    read_partitions,
    build_null_safe_condition,
)
from storepulse.sources.storage import cached, list_child_names, glob_paths
from storepulse.streaming.job import StreamJob

ONE_MICROSECOND = timedelta(microseconds=1)
UNBOUNDED_DURATION = 10_000 * 365 * DAY

# Limits the size of the time predicate. Excess periods are merged with their nearest neighbours.
_MAX_PERIODS = 16


@dataclass(frozen=True)
class BatchScope:
    """The event-time periods (inclusive, in epoch microseconds) and keys that a micro-batch can affect."""

    periods: Sequence[tuple[int, int]]
    keys: DataFrame | None = None
    key_range: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, time: Column | str, key: str | None = None) -> Self:
        """Build a scope from each day's min and max event time. A numeric key's range enables Parquet data skipping."""
        is_numeric = dict(rows.dtypes).get(key) == "bigint"
        range_cols = [F.unix_micros(time), *[key] * is_numeric]
        min_max_exprs = (
            agg_func(column) for column in range_cols for agg_func in (F.min, F.max)
        )
        daily_bounds = sorted(
            tuple(row)[1:]
            for row in rows.groupBy(period_index(time, DAY))
            .agg(*min_max_exprs)
            .collect()
        )
        if not daily_bounds:
            return cls([])
        widest_gap_indices = sorted(
            range(1, len(daily_bounds)),
            key=lambda i: daily_bounds[i - 1][1] - daily_bounds[i][0],
        )[: _MAX_PERIODS - 1]
        split_indices = [0, *sorted(widest_gap_indices), len(daily_bounds)]
        return cls(
            [
                (daily_bounds[start][0], daily_bounds[stop - 1][1])
                for start, stop in zip(split_indices, split_indices[1:])
            ],
            rows.select(key) if key else None,
            (
                F.col(key).between(
                    min(bounds[2] for bounds in daily_bounds),
                    max(bounds[3] for bounds in daily_bounds),
                )
                if is_numeric
                else None
            ),
        )

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> Self:
        """Return a scope with the same keys and each period extended by ``before`` and ``after``."""
        return replace(
            self,
            periods=[
                (start - to_micros(before), end + to_micros(after))
                for start, end in self.periods
            ],
        )

    def covers(self, time: Column | str) -> Column:
        """Return a predicate that is true when ``time`` falls within any period."""
        time = F.col(time) if isinstance(time, str) else time
        predicates = (
            time.between(*(F.timestamp_micros(F.lit(bound)) for bound in period))
            for period in self.periods
        )
        return reduce(or_, predicates, F.lit(False))

    def restrict(self, rows: DataFrame, time: Column | str) -> DataFrame:
        """Filter ``rows`` to this scope's periods and keys."""
        rows = rows.where(self.covers(time))
        if self.key_range is not None:
            rows = rows.where(self.key_range)
        return (
            rows
            if self.keys is None
            else rows.join(self.keys, self.keys.columns, "left_semi")
        )

    def read_days(self, job: StreamJob, name: str, schema: str) -> DataFrame:
        """Read the ``event_date`` partitions that overlap the periods, without listing files in other partitions."""

        def overlaps_scope(partition: str) -> bool:
            midnight_us = int(
                np.datetime64(partition.removeprefix("event_date="), "us").astype(
                    np.int64
                )
            )
            return any(
                start < midnight_us + to_micros(DAY) and midnight_us <= end
                for start, end in self.periods
            )

        table_path = job.path(name)
        partitions = [
            child
            for child in list_child_names(job.spark, table_path)
            if child.startswith("event_date=")
        ]
        return read_partitions(
            job.spark,
            table_path,
            [
                f"{table_path}/{partition}"
                for partition in partitions
                if overlaps_scope(partition)
            ],
            schema,
        )


class BatchHistory:
    """Stores the rows of all micro-batches so far, partitioned by the date of ``time``."""

    def __init__(
        self,
        job: StreamJob,
        schema: str,
        time: Column | str = "ts",
        key: str | None = None,
    ) -> None:
        self._job = job
        self._name = "state/history"
        self._time = time
        self._key = key
        self._schema = f"{schema}, batch bigint"

    def add(self, rows: DataFrame, batch_id: int) -> BatchScope:
        """Append the rows of a micro-batch, and return their scope."""
        spark = self._job.spark
        table_path = self._job.path(self._name)
        self._job.append(
            self._name,
            rows.withColumn("event_date", to_utc_date(self._time)),
            batch_id,
            "event_date",
        )
        partition_paths = glob_paths(
            spark, f"{table_path}/event_date=*/batch={batch_id}"
        )
        # The first batch contains every key in the history, so it needs no key filter.
        return BatchScope.of(
            read_partitions(spark, table_path, partition_paths, self._schema),
            self._time,
            self._key if batch_id else None,
        )

    def within(self, scope: BatchScope) -> DataFrame:
        """Return the rows in scope, each with the ID of the ``batch`` that added it."""
        return scope.restrict(
            scope.read_days(self._job, self._name, self._schema), self._time
        )


class KeyedState:
    """Stores one row per key, partitioned by the last key column. A micro-batch rewrites only the affected partitions.

    Each row also stores its ``previous`` values, so a replayed batch starts from the same state as its first attempt.
    """

    def __init__(
        self, job: StreamJob, name: str, key_schema: str, value_schema: str
    ) -> None:
        self._job, self._name = job, f"state/{name}"
        self._keys = StructType.fromDDL(key_schema).names
        self._schema = f"{key_schema}, {value_schema}"
        stored_schema = f"{self._schema}, previous struct<{value_schema}>, batch bigint"
        self._table = UpsertTable(
            job.spark, job.path(self._name), stored_schema, self._keys, self._keys[-1]
        )

    def update(
        self, rows: DataFrame, batch_id: int, **aggregations: Column
    ) -> DataFrame:
        """Aggregate each key's stored values with those in ``rows``, then upsert and return the updated rows."""
        with cached(rows):
            stored = self._table.read_days_of(rows)
            previous = F.when(F.col("batch") == batch_id, F.col("previous")).otherwise(
                F.struct(*aggregations)
            )
            matched = stored.join(
                rows, build_null_safe_condition(stored, rows, self._keys), "left_semi"
            )
            previous_state = matched.withColumn("previous", previous).select(
                *self._keys, "previous.*", "previous"
            )
            combined = previous_state.unionByName(rows, allowMissingColumns=True)
            agg_exprs = aggregations | {
                "previous": F.first("previous", ignorenulls=True),
                "batch": F.lit(batch_id).cast("long"),
            }
            self._table.upsert(
                combined.groupBy(*self._keys).agg(
                    *(expr.alias(name) for name, expr in agg_exprs.items())
                )
            )
            return (
                self._table.read_days_of(rows)
                .where(F.col("batch") == batch_id)
                .drop("batch")
            )

    def within(self, scope: BatchScope, time: Column | str) -> DataFrame:
        """Return the rows in scope. The state must be partitioned by ``event_date``."""
        return scope.restrict(
            scope.read_days(self._job, self._name, self._schema), time
        )


class CarryOverState:
    """Passes rows to the next micro-batch. Writes alternate between two directories to keep a replay's input intact."""

    def __init__(self, job: StreamJob, name: str, schema: str) -> None:
        self._job = job
        self._name = f"state/{name}"
        self._schema = schema

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save rows for the batch after ``batch_id``."""
        rows.write.mode("overwrite").parquet(
            self._job.path(f"{self._name}/turn={batch_id % 2}")
        )

    def load(self, batch_id: int) -> DataFrame:
        """Load the rows saved by the batch before ``batch_id``."""
        return self._job.read(f"{self._name}/turn={(batch_id - 1) % 2}", self._schema)


class HighWaterMarks:
    """Tracks the running maximum of each given integer column in a marker file."""

    def __init__(self, job: StreamJob, name: str, *columns: Column | str) -> None:
        self._marker = job.marker(name)
        self._columns = columns

    def advance(
        self, rows: DataFrame, batch_id: int
    ) -> tuple[list[int | None], list[int | None]]:
        """Update the marks and return their values before and after the batch; ``None`` means no value seen yet."""
        state = self._marker.read() or {
            "batch": None,
            "after": [None] * len(self._columns),
        }
        if state["batch"] != batch_id:
            column_marks = zip(self._columns, state["after"], strict=True)
            after = rows.agg(
                *(
                    F.greatest(F.max(column), F.lit(mark))
                    for column, mark in column_marks
                )
            ).first()
            state = {"batch": batch_id, "before": state["after"], "after": list(after)}
            self._marker.write(state)
        return state["before"], state["after"]
