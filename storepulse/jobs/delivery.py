"""Idempotent merging of a named delivery of events into a store (a directory of tables)."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs.ingest import load_events
from storepulse.sources.log_formats import LogFormat
from storepulse.sources.sinks import (
    cluster_by_day,
    read_table,
    write_batch,
    write_table,
)
from storepulse.sources.storage import list_child_names, write_marker_file
from storepulse.sources.tables import Table


class IncompleteDeliveryError(RuntimeError):
    """Raised when merging a delivery into a store that has an incomplete merge of another delivery."""


@dataclass(frozen=True)
class Delivery:
    """A batch of events merged into a store together. The historical backfill is simply the first delivery.

    ``name`` is the idempotency key: merging the same name again resumes an interrupted merge and is otherwise a
    no-op. If ``typed`` is set, the sources are typed event tables; otherwise they are raw log lines.
    """

    spark: SparkSession
    store: str
    name: str
    typed: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            raise ValueError(
                "a delivery's name consists of letters, digits, '-' and '_'"
            )

    def path(self, table: str) -> str:
        """Return the path of a table in the store."""
        return f"{self.store.rstrip('/')}/{table}"

    def events(self, source: str, log: LogFormat, table: Table) -> DataFrame:
        """Load the delivery's events of one type. Malformed lines are written to the store's ``quarantine``."""
        if self.typed:
            return table.read_path(self.spark, source)
        return load_events(
            self.spark,
            source,
            log,
            self.path(f"quarantine/{log.name}/batch={self.name}"),
        )

    def append(self, table: str, df: DataFrame, day_column: str) -> DataFrame:
        """Write this delivery's batch to a day-partitioned table, and return the batch read back from storage."""
        write_batch(
            cluster_by_day(df, day_column), self.path(table), self.name, day_column
        )
        stored = read_table(
            self.spark, self.path(table), f"{df.schema.toDDL()}, batch string"
        )
        return stored.where(stored.batch == self.name)

    def merged_before(self) -> int:
        """Return the number of deliveries fully merged into the store."""
        return len(self._reached("applied"))

    def merge(
        self,
        compute_changes: Callable[[], DataFrame],
        apply_changes: Callable[[DataFrame], None],
    ) -> DataFrame:
        """Persist the result of ``compute_changes``, apply it to the store with ``apply_changes``, and return it.

        The changes are persisted before any table they derive from is modified, so ``apply_changes`` can be retried.
        """
        changes_path = self.path(f"changes/batch={self.name}")
        applied = self._reached("applied")
        if self.name not in applied:
            if unfinished := self._reached("started") - applied - {self.name}:
                raise IncompleteDeliveryError(
                    f"merge {unfinished.pop()!r} again before {self.name!r}"
                )
            self._mark("started")
            if self.name not in self._reached("recorded"):
                write_table(compute_changes(), changes_path)
                self._mark("recorded")
            apply_changes(self.spark.read.parquet(changes_path))
            self._mark("applied")
        return self.spark.read.parquet(changes_path)

    def _reached(self, stage: str) -> set[str]:
        return set(list_child_names(self.spark, self.path(f"journal/{stage}")))

    def _mark(self, stage: str) -> None:
        write_marker_file(self.spark, self.path(f"journal/{stage}/{self.name}"))
