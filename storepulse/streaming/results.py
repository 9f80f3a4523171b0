"""Sinks that publish a job's results as they become due and correct them when late events arrive.

Each micro-batch recomputes the results within its scope. Rows that differ from the stored ones are appended, and a
file is rewritten only if it contains a stale row. Late events are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.times import DAY, to_micros, add_duration, to_utc_date
from storepulse.operators.windows import Windows
from storepulse.sources.sinks import (
    read_partitions,
    replace_partitions,
    build_null_safe_condition,
    write_reports,
    write_table,
)
from storepulse.sources.storage import cached
from storepulse.streaming.job import StreamJob
from storepulse.streaming.state import (
    UNBOUNDED_DURATION,
    ONE_MICROSECOND,
    HighWaterMarks,
    BatchHistory,
    BatchScope,
)

Transform = Callable[[DataFrame], DataFrame]

_PARTITION = ["event_date", "batch"]
_PARTITION_SCHEMA = "event_date date, batch bigint"
_NOT_DUE = "not-due"


@dataclass(frozen=True)
class ReportSpec:
    """How to render a job's single output as one text block per window, and how long after its end a window is final."""

    render: Transform
    after: timedelta = timedelta(0)


class Results:
    """Writes a job's distinct result rows to outputs partitioned by the date of ``time``.

    ``route`` gives each row's output name. ``clocks`` are the inputs' event-time columns, and the watermark trails
    the slowest of them by ``delay``. When the job buffers results, a row is published once the watermark passes
    ``due``. Rows without a due time are published immediately.
    """

    def __init__(
        self,
        job: StreamJob,
        outputs: Sequence[str],
        schema: str,
        time: Column,
        due: Column | None = None,
        delay: timedelta = timedelta(0),
        route: Column | None = None,
        clocks: Sequence[Column | str] = ("ts",),
        reports: ReportSpec | None = None,
    ) -> None:
        self._job = job
        self._outputs = outputs
        self._schema = schema
        self._time = time
        self._due = due
        self._delay, self._reports = delay, reports
        self._route = F.lit(outputs[0]) if route is None else route
        self._columns = StructType.fromDDL(schema).names
        self._state = f"state/{outputs[0]}"
        self._progress = job.marker(f"{outputs[0]}/progress")
        self._clocks = HighWaterMarks(
            job, f"{outputs[0]}/clocks", *map(F.unix_micros, clocks)
        )
        job.at_end_of_input(self._publish_the_rest)

    def revise(
        self, scope: BatchScope, recompute: Transform, events: DataFrame, batch_id: int
    ) -> None:
        """Replace the results in scope by applying ``recompute`` to them, and publish those that are now due."""
        last = self._resume()
        if last.get("batch") == batch_id:
            return
        watermark_us = to_micros(UNBOUNDED_DURATION)
        if self._job.options.holds_back and self._due is not None:
            _, max_times_us = self._clocks.advance(events, batch_id)
            watermark_us = (
                -to_micros(UNBOUNDED_DURATION)
                if None in max_times_us
                else min(max_times_us) - to_micros(self._delay)
            )
        if last:
            self._step(last, scope, recompute, watermark_us, batch_id)
        else:
            self._first_step(recompute(self._nothing()), scope, watermark_us, batch_id)

    def _publish_the_rest(self) -> None:
        last = self._resume()
        if last.get("is_holding"):
            self._step(
                last,
                BatchScope([]),
                lambda df: df,
                to_micros(UNBOUNDED_DURATION),
                last["batch"],
            )

    def _first_step(
        self, results: DataFrame, scope: BatchScope, watermark_us: int, batch_id: int
    ) -> None:
        """Write the outputs in full, since there is nothing to diff against yet. A replay overwrites them."""
        is_buffering = watermark_us < to_micros(UNBOUNDED_DURATION)
        routed = self._placed(
            results.select(*self._columns, self._destination(watermark_us)), step=0
        )
        with cached(routed, is_buffering or len(self._outputs) > 1):
            for name in self._outputs:
                written = write_table(
                    _filter_by_destination(routed, name),
                    self._job.path(name),
                    _PARTITION,
                )
                self._job.echo(name, written.drop(*_PARTITION))
            if is_buffering:
                self._hold(routed)
        self._write_reports(scope, watermark_us)
        self._progress.write(
            {
                "step": 0,
                "batch": batch_id,
                "watermark_us": watermark_us,
                "is_holding": is_buffering,
            }
        )

    def _step(
        self,
        last: dict,
        scope: BatchScope,
        recompute: Transform,
        watermark_us: int,
        batch_id: int,
    ) -> None:
        """Stage all changes and write a commit plan before modifying any output, so that a crash is recoverable."""
        step = last["step"] + 1
        changes = self._placed(self._moves(last, scope, recompute, watermark_us), step)
        changes = write_table(changes, self._job.path(f"{self._state}/moves"))
        change_summary = (
            changes.select(
                "origin", "destination", F.unix_date("event_date").alias("day")
            )
            .distinct()
            .collect()
        )
        outdated = sorted({row.origin for row in change_summary} - {None, _NOT_DUE})
        destinations = {row.destination for row in change_summary}
        plan = {
            "outputs": sorted(destinations - {None, _NOT_DUE}),
            "outdated": outdated,
            "refilled": self._stage_survivors(changes, outdated),
            "rewrite_held": last["is_holding"] or _NOT_DUE in destinations,
            "periods": [
                (day * to_micros(DAY),) * 2
                for day in {row.day for row in change_summary}
            ],
        }
        if self._reports and self._reports.after:
            report_delay_us = to_micros(self._reports.after)
            plan["periods"].append(
                (
                    last["watermark_us"] - report_delay_us,
                    watermark_us - report_delay_us + 1,
                )
            )
        progress = {"step": step, "batch": batch_id, "watermark_us": watermark_us}
        self._progress.write(
            progress | {"is_holding": _NOT_DUE in destinations, "plan": plan}
        )
        self._resume()

    def _moves(
        self, last: dict, scope: BatchScope, recompute: Transform, watermark_us: int
    ) -> DataFrame:
        """Return the rows to publish, delete or buffer, each with its ``origin`` directory and ``destination``."""
        schema = f"{self._schema}, {_PARTITION_SCHEMA}"
        published = (
            _with_origin(scope.read_days(self._job, name, schema), name)
            for name in self._outputs
        )
        buffered = (
            self._job.read(f"{self._state}/{_NOT_DUE}", self._schema)
            if last["is_holding"]
            else self._nothing()
        )
        buffered = buffered.withColumn("origin", F.lit(_NOT_DUE))
        stored = reduce(
            DataFrame.union, (rows.drop(*_PARTITION) for rows in published), buffered
        )
        old_results = scope.restrict(stored, self._time)
        new_results = recompute(old_results.select(*self._columns)).select(
            *self._columns
        )

        diff_inputs = (
            buffered,
            old_results.withColumn("change", F.lit(-1)),
            new_results.withColumn("change", F.lit(1)),
        )
        diff = (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                diff_inputs,
            )
            .groupBy(*self._columns)
            .agg(
                F.max("origin").alias("origin"),
                F.sum("change").eqNullSafe(-1).alias("is_gone"),
            )
            .withColumn(
                "destination",
                F.when(~F.col("is_gone"), self._destination(watermark_us)),
            )
        )
        is_unchanged = F.substring_index("origin", "/", 1).eqNullSafe(
            F.col("destination")
        )
        return diff.where(~is_unchanged | (F.col("destination") == _NOT_DUE)).drop(
            "is_gone"
        )

    def _stage_survivors(self, changes: DataFrame, outdated: list[str]) -> list[str]:
        """Stage the rows to retain from the outdated partitions, and return the partitions that have any."""
        if not outdated:
            return []

        def read_outdated_partitions(name: str) -> DataFrame:
            paths = [
                self._job.path(partition)
                for partition in outdated
                if partition.startswith(f"{name}/")
            ]
            rows = read_partitions(
                self._job.spark,
                self._job.path(name),
                paths,
                f"{self._schema}, {_PARTITION_SCHEMA}",
            )
            return _with_origin(rows, name)

        stored = reduce(DataFrame.union, map(read_outdated_partitions, self._outputs))
        retained = stored.join(
            changes,
            build_null_safe_condition(stored, changes, [*self._columns, "origin"]),
            "left_anti",
        )
        retained = write_table(retained, self._job.path(f"{self._state}/survivors"))
        return [origin for (origin,) in retained.select("origin").distinct().collect()]

    def _resume(self) -> dict:
        """Apply the pending commit plan, if any, and return the current progress."""
        progress = self._progress.read()
        if plan := progress.pop("plan", None):
            job = self._job
            schema = f"{self._schema}, {_PARTITION_SCHEMA}"
            retained = job.read(f"{self._state}/survivors", f"{schema}, origin string")
            for name in {partition.partition("/")[0] for partition in plan["refilled"]}:
                output_rows = retained.where(F.col("origin").startswith(f"{name}/"))
                replace_partitions(
                    output_rows.drop("origin"), job.path(name), _PARTITION
                )
            for partition in set(plan["outdated"]) - set(plan["refilled"]):
                write_table(self._nothing(), job.path(partition))

            changes = job.read(f"{self._state}/moves", f"{schema}, destination string")
            for name in plan["outputs"]:
                job.echo(name, _filter_by_destination(changes, name).drop(*_PARTITION))
                replace_partitions(
                    _filter_by_destination(changes, name), job.path(name), _PARTITION
                )
            if plan["rewrite_held"]:
                self._hold(changes)
            self._write_reports(BatchScope(plan["periods"]), progress["watermark_us"])
            self._progress.write(progress)
        return progress

    def _hold(self, rows: DataFrame) -> None:
        write_table(
            _filter_by_destination(rows, _NOT_DUE),
            self._job.path(f"{self._state}/{_NOT_DUE}"),
        )

    def _write_reports(self, scope: BatchScope, watermark_us: int) -> None:
        if self._reports:
            results = scope.read_days(self._job, self._outputs[0], self._schema)
            final_results = results.where(
                F.unix_micros(add_duration(self._due, self._reports.after))
                < watermark_us
            )
            rendered = self._reports.render(final_results).withColumn(
                "event_date", to_utc_date(self._time)
            )
            write_reports(rendered, self._job.path("reports"), ["event_date"])

    def _destination(self, watermark_us: int) -> Column:
        is_not_due = (
            F.lit(False)
            if self._due is None
            else F.unix_micros(self._due) >= watermark_us
        )
        return F.when(is_not_due, _NOT_DUE).otherwise(self._route).alias("destination")

    def _placed(self, rows: DataFrame, step: int) -> DataFrame:
        return rows.withColumns(
            {"event_date": to_utc_date(self._time), "batch": F.lit(step).cast("long")}
        )

    def _nothing(self) -> DataFrame:
        return read_partitions(self._job.spark, self._state, [], self._schema)


class WindowResultSink:
    """Writes per-window results, aggregated from panes by ``summarise``, to one output. A window is due when it ends."""

    def __init__(
        self,
        job: StreamJob,
        output: str,
        schema: str,
        windows: Windows,
        delay: timedelta,
        summarise: Transform,
        reports: ReportSpec | None = None,
    ) -> None:
        self._job = job
        self._windows = windows
        self._summarise = summarise
        self.pane_time = windows.end(F.col("last_window"))
        due_ts = add_duration("window_end", -ONE_MICROSECOND)
        self._results = Results(
            job, [output], schema, F.col("window_end"), due_ts, delay, reports=reports
        )

    def add_panes(self, panes: DataFrame, events: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's panes to the history and recompute the affected windows."""
        history = BatchHistory(
            self._job, panes.schema.toNullable().toDDL(), self.pane_time
        )
        self.revise(history.add(panes, batch_id), history.within, events, batch_id)

    def revise(
        self,
        pane_scope: BatchScope,
        read_panes: Callable[[BatchScope], DataFrame],
        events: DataFrame,
        batch_id: int,
    ) -> None:
        """Recompute the windows containing any pane whose ``pane_time`` falls within ``pane_scope``."""
        window_span = self._windows.size - ONE_MICROSECOND
        window_scope = pane_scope.widened(before=window_span)
        rows = self._summarise(
            read_panes(window_scope.widened(after=window_span))
        ).where(window_scope.covers("window_end"))
        self._results.revise(window_scope, lambda _: rows, events, batch_id)


def _with_origin(rows: DataFrame, output: str) -> DataFrame:
    path_segments = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in _PARTITION
    )
    return rows.withColumn("origin", F.concat_ws("/", F.lit(output), *path_segments))


def _filter_by_destination(rows: DataFrame, destination: str) -> DataFrame:
    return rows.where(F.col("destination") == destination).drop("destination")
