"""Skew-tolerant window functions (lag/lead, running aggregates, row number) that stay parallel on hot keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. :class:`KeyedSequences` detects the keys that are
too large for that, checkpoints their rows once and range-partitions them into slices. Window functions then run per
key and slice, and values that cross slice boundaries come from a summary with one row per slice. All other rows
use a regular window. The split points affect only load balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.operators.skew import (
    choose_split_points,
    build_split_key_filter,
    hash_keys,
)
from storepulse.sources.storage import checkpoint_to_shared_dir

_SLICE = "_slice"

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class KeyedSequences:
    """Rows partitioned by key and ordered within each key. Methods add columns; :meth:`rows` returns the result."""

    plain: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> KeyedSequences:
        """Partition ``df`` by ``keys`` and order it by ``order_cols``; with no keys, all rows form one sequence.

        ``order_cols`` must be non-null integers, booleans or timestamps, together unique within a key. ``df`` is
        scanned once to detect hot keys and, if there are any, once for their rows, however many columns are added.
        """
        dtypes = dict(df.dtypes)
        numeric_order_cols = [
            (
                F.unix_micros(name)
                if dtypes[name] == "timestamp"
                else F.col(name).cast("bigint")
            )
            for name in order_cols
        ]
        split_points = choose_split_points(df, keys, numeric_order_cols)
        is_hot = build_split_key_filter(keys, split_points)
        if is_hot is None:
            return cls(df, None, keys, order_cols)
        sliced = checkpoint_to_shared_dir(
            _with_slice_index(
                df.where(is_hot),
                F.array(hash_keys(keys), *numeric_order_cols),
                split_points,
            )
        )
        return cls(df.where(~is_hot), sliced, keys, order_cols)

    def rows(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return (
            self.plain
            if self.sliced is None
            else self.plain.unionByName(self.sliced.drop(_SLICE))
        )

    def numbered(self, output_col: str) -> KeyedSequences:
        """Add each row's 1-based row number within its key, as a 64-bit integer."""
        counted = self.preceding(output_col, F.sum, F.lit(1))
        row_num = F.coalesce(output_col, F.lit(0)) + 1
        sliced = (
            None
            if self.sliced is None
            else counted.sliced.withColumn(output_col, row_num)
        )
        return replace(
            self, plain=counted.plain.withColumn(output_col, row_num), sliced=sliced
        )

    def preceding(
        self, output_col: str, agg_func: Aggregate, value: Column
    ) -> KeyedSequences:
        """Add ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the preceding rows; null if there are none."""
        return self._scan(output_col, agg_func, value, backwards=False)

    def following(
        self, output_col: str, agg_func: Aggregate, value: Column
    ) -> KeyedSequences:
        """Add ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the following rows; null if there are none."""
        return self._scan(output_col, agg_func, value, backwards=True)

    def neighbours(self, columns: Sequence[str], **offsets: int) -> KeyedSequences:
        """Add one column per keyword argument, holding a struct of ``columns`` from the row at that offset.

        Positive offsets lead and negative offsets lag. The struct is null if the offset is outside the sequence.
        """
        row_struct = F.struct(*columns)
        slice_window = self._in_slice(backwards=False)

        def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.lead(row_struct, offset).over(window)
                for name, offset in offsets.items()
            }

        plain = self.plain.withColumns(
            build_offset_columns(self._in_order(self.keys, backwards=False))
        )
        if self.sliced is None:
            return replace(self, plain=plain)

        row_num = F.row_number().over(slice_window)
        slice_size = F.count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        position_cols = {
            "_from_start": row_num,
            "_from_end": slice_size.cast("int") - row_num + 1,
        }
        sliced = self.sliced.withColumns(
            build_offset_columns(slice_window) | position_cols
        )
        for backwards in (False, True):
            if distances := {
                name: abs(offset)
                for name, offset in offsets.items()
                if (offset > 0) == backwards
            }:
                sliced = self._look_past_cuts(sliced, row_struct, distances, backwards)
        return replace(self, plain=plain, sliced=sliced.drop(*position_cols))

    def _scan(
        self, output_col: str, agg_func: Aggregate, value: Column, backwards: bool
    ) -> KeyedSequences:
        def aggregate_preceding(column: Column | str, window: WindowSpec) -> Column:
            return agg_func(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        plain = self.plain.withColumn(
            output_col, aggregate_preceding(value, self._in_order(self.keys, backwards))
        )
        if self.sliced is None:
            return replace(self, plain=plain)

        slice_totals = self.sliced.groupBy(*self.keys, _SLICE).agg(
            agg_func(value).alias("_carried")
        )
        prefix_totals = slice_totals.withColumn(
            "_carried", aggregate_preceding("_carried", self._over_slices(backwards))
        )
        sliced = self._attach(
            self.sliced.withColumn(
                output_col, aggregate_preceding(value, self._in_slice(backwards))
            ),
            prefix_totals,
        )
        merged_value = _MERGE_FUNCTIONS[agg_func](F.col(output_col), F.col("_carried"))
        return replace(
            self,
            plain=plain,
            sliced=sliced.withColumn(output_col, merged_value).drop("_carried"),
        )

    def _look_past_cuts(
        self,
        sliced: DataFrame,
        row_struct: Column,
        distances: dict[str, int],
        backwards: bool,
    ) -> DataFrame:
        """Fill in lag values from earlier slices or, if ``backwards``, lead values from later slices."""
        max_distance = max(distances.values())
        rows_in_scan_order = F.sort_array(
            F.collect_list(F.struct("_place", row_struct.alias("row"))), asc=False
        ).getField("row")
        preceding_slices_window = self._over_slices(backwards).rowsBetween(
            -max_distance, -1
        )
        boundary_rows = (
            self.sliced.withColumn(
                "_place", F.row_number().over(self._in_slice(not backwards))
            )
            .where(F.col("_place") <= max_distance)
            .groupBy(*self.keys, _SLICE)
            .agg(rows_in_scan_order.alias("_carried"))
            .withColumn(
                "_carried",
                F.flatten(F.collect_list("_carried").over(preceding_slices_window)),
            )
        )
        position = F.col("_from_end" if backwards else "_from_start")
        filled_cols = {
            name: F.when(
                position <= distance,
                F.try_element_at("_carried", position - distance - 1),
            ).otherwise(F.col(name))
            for name, distance in distances.items()
        }
        return (
            self._attach(sliced, boundary_rows)
            .withColumns(filled_cols)
            .drop("_carried")
        )

    def _in_order(self, partition_cols: Sequence[str], backwards: bool) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if backwards else F.asc, self.order)
        )

    def _in_slice(self, backwards: bool) -> WindowSpec:
        return self._in_order([*self.keys, _SLICE], backwards)

    def _over_slices(self, backwards: bool) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            F.desc(_SLICE) if backwards else F.asc(_SLICE)
        )

    def _attach(self, sliced: DataFrame, slice_summary: DataFrame) -> DataFrame:
        """Join each slice's summary to its rows. Spark broadcasts the summary only if it estimates it to be small."""
        slice_id = F.struct(*self.keys, _SLICE)
        keyed_summary = slice_summary.select(slice_id.alias("_slice_id"), "_carried")
        return sliced.join(keyed_summary, slice_id == F.col("_slice_id"), "left").drop(
            "_slice_id"
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


def _with_slice_index(
    df: DataFrame, position: Column, split_points: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Add the slice index: the number of split points at or before ``position``, or 0 where that is null.

    The binary search uses one projection per step, which keeps it within whole-stage codegen.
    """
    split_points_array = F.from_json(
        F.lit(json.dumps(split_points)), "array<array<bigint>>"
    )
    slice_index = F.col(_SLICE)
    df = df.withColumns({"_position": position, _SLICE: F.lit(0)})
    for power in reversed(range(len(split_points).bit_length())):
        stride = 1 << power
        is_at_or_after_split = F.get(
            split_points_array, slice_index + (stride - 1)
        ) <= F.col("_position")
        df = df.withColumn(
            _SLICE,
            F.when(is_at_or_after_split, slice_index + stride).otherwise(slice_index),
        )
    return df.drop("_position")
