"""Shared infrastructure for streaming jobs: run options, checkpoint locations and query lifecycle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from storepulse.functions.times import format_interval
from storepulse.session import default_settings
from storepulse.sources.sinks import print_rows, read_table, write_batch, write_table
from storepulse.sources.storage import MarkerStore, pin_parameters

BatchHandler = Callable[[DataFrame, int], None]

# Use RocksDB so that state does not have to fit on the heap. Changelog checkpointing uploads only the changes, and
# disabling row tracking skips a lookup on each write that is only needed for the row-count metric.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunOptions:
    """Run options for a streaming job. The defaults process the backlog and return the complete result.

    Attributes:
        live: Buffer each result until the watermark (event time minus the job's ``delay``) passes it. Events that
            arrive later are still counted and correct the published results.
        finish: Flush buffered results once all available input is processed. If more input arrives afterwards, a
            later run corrects these rows.
        every: Keep running with this trigger interval instead of stopping once the available input is processed.
        files_per_batch: Maximum number of files per micro-batch. Text files are read in file name order. Parquet
            files are read oldest first, which must match their arrival order.
        strict: Fail on a malformed line instead of quarantining it.
        echo: Print up to this many rows of each micro-batch write, labelled with the output name.
    """

    live: bool = False
    finish: bool = True
    every: timedelta | None = None
    files_per_batch: int | None = None
    strict: bool = False
    echo: int = 0

    @property
    def holds_back(self) -> bool:
        """Whether results wait for the watermark. This is unnecessary when the run is a single, final micro-batch."""
        return (
            self.live
            or not self.finish
            or self.every is not None
            or self.files_per_batch is not None
        )


BACKLOG_OPTIONS = RunOptions()


class StreamJob:
    """A group of streaming queries that share an output directory. Rerunning with the same directory resumes them.

    The stored state depends on ``kind`` and ``pinned_params``, so a resumed job must use the same values.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: str,
        output: str,
        options: RunOptions,
        **pinned_params: object,
    ) -> None:
        self.spark = spark
        self.options = options
        self._output = output.rstrip("/")
        self._writers: list[DataStreamWriter] = []
        self._final_steps: list[Callable[[], None]] = []
        pin_parameters(spark, self.path("state/parameters"), job=kind, **pinned_params)

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self._output}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read all rows written to a named output so far."""
        return read_table(self.spark, self.path(name), schema)

    def read_together(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read and union multiple outputs that share a schema."""
        return reduce(
            DataFrame.unionByName, (self.read(name, schema) for name in names)
        )

    def marker(self, name: str) -> MarkerStore:
        """Return the named marker store in the job's state directory."""
        return MarkerStore(self.spark, self.path(f"state/{name}"))

    def spool(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within a micro-batch. Unlike caching, this scales to any backlog size."""
        return write_table(df, self.path(f"state/spool/{name}"))

    def append(
        self, name: str, df: DataFrame, batch_id: int, day_column: str | None = None
    ) -> None:
        """Append a micro-batch to a named output, exactly once."""
        self.echo(name, df)
        write_batch(df, self.path(name), batch_id, day_column)

    def echo(self, name: str, df: DataFrame) -> None:
        """Print the rows for a named output to the console if the ``echo`` option is set."""
        if self.options.echo and not name.startswith("state/"):
            print_rows(df, name, self.options.echo)

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> None:
        """Register ``handler`` for the new or updated rows of each micro-batch. It is called again on replay."""
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        interval = self.options.every
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": format_interval(interval)}
        )
        self._writers.append(writer.trigger(**trigger).foreachBatch(handler))

    def at_end_of_input(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to be called after a run with ``finish`` enabled has processed all its input."""
        self._final_steps.append(callback)

    def run(self) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others and raise its error."""
        active_queries = []
        try:
            with default_settings(self.spark, _STATE_STORE_DEFAULTS):
                for writer in self._writers:
                    active_queries.append(writer.start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        if self.options.finish and self.options.every is None:
            for callback in self._final_steps:
                callback()
