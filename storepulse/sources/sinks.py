"""Parquet result tables. All writes are idempotent: retrying one, even after a failure, does not duplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.times import to_utc_date
from storepulse.sources.storage import (
    cached,
    list_child_names,
    exists,
    read_marker_file,
    write_marker_file,
)

_PARTS_PER_DAY = 32


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist yet."""
    return read_partitions(spark, path, [path] if exists(spark, path) else [], schema)


def read_days(
    path: str, schema: StructType | str, day_column: str, days_df: DataFrame
) -> DataFrame:
    """Read only the day partitions that occur in ``days_df``, without listing the files of other partitions."""
    spark = days_df.sparkSession
    partition_names = {
        name
        for name in list_child_names(spark, path)
        if name.startswith(f"{day_column}=")
    }
    if partition_names:
        days = days_df.select(F.col(day_column).cast("string")).distinct().collect()
        partition_names &= {f"{day_column}={day}" for (day,) in days}
    return read_partitions(
        spark, path, [f"{path}/{name}" for name in sorted(partition_names)], schema
    )


def read_partitions(
    spark: SparkSession, table: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read partition directories with the given schema, or return an empty DataFrame if ``folders`` is empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders:
        return (
            spark.range(1)
            .limit(0)
            .select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in struct_type
                )
            )
        )
    return (
        spark.read.schema(struct_type)
        .option("basePath", table)
        .parquet(*folders)
        .select(*struct_type.names)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def build_null_safe_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on ``keys``."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def write_routed_outputs(rows: DataFrame, path: str, route: Column) -> DataFrame:
    """Write each row to the partition ``<path>/output=<name>`` selected by ``route``, in a single pass."""
    return write_table(rows.withColumn("output", route), path, ["output"]).drop(
        "output"
    )


def write_reports(
    reports: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the ``report`` column as text, sorted by window within each file, with a blank line after each report.

    Overwrites the whole directory or, if it is partitioned, only the partitions present in ``reports``.
    """
    sorted_reports = reports.sortWithinPartitions(*partition_by, "window_end").select(
        "report", *partition_by
    )
    writer = (
        sorted_reports.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    writer.text(path, lineSep="\n\n")


def write_batch(
    rows: DataFrame, path: str, batch_id: int | str, day_column: str | None = None
) -> None:
    """Write a micro-batch or delivery to the partition ``batch=<id>``. Replaying it overwrites that partition."""
    if day_column:
        replace_partitions(
            rows.withColumn("batch", F.lit(batch_id)), path, [day_column, "batch"]
        )
    else:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def cluster_by_day(rows: DataFrame, day_column: str) -> DataFrame:
    """Rebalance by day and salt to write a few files per day, avoiding both small files and single-task writes.

    Adaptive query execution further splits the partitions of large days and coalesces those of small days.
    """
    salt = F.pmod(F.hash(*rows.columns), F.lit(_PARTS_PER_DAY))
    return (
        rows.withColumn("_part", salt)
        .hint("rebalance", day_column, "_part")
        .drop("_part")
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date by which event tables are partitioned."""
    return events.withColumn("event_date", to_utc_date("ts"))


def with_window_date(results: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date of ``window_end`` by which per-window tables are partitioned."""
    return results.withColumn("window_date", to_utc_date("window_end"))


def format_labelled_lines(rows: DataFrame) -> DataFrame:
    """Format batch or streaming rows with a ``label`` column as ``label> {json}``, so results can share a console."""
    row_json = F.to_json(F.struct(*rows.drop("label").columns), {"timeZone": "UTC"})
    return rows.select(F.concat_ws("> ", "label", row_json).alias("line"))


def print_rows(rows: DataFrame, label: str, limit: int) -> None:
    """Print up to ``limit`` rows using :func:`format_labelled_lines`. An existing ``label`` column takes precedence."""
    labelled = (
        rows if "label" in rows.columns else rows.withColumn("label", F.lit(label))
    )
    for (line,) in format_labelled_lines(labelled).take(limit):
        print(line)


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, partitioned by a date or bucket that never changes for a key.

    An upsert rewrites only the affected partitions. Overwriting a Parquet directory is not atomic, so the merged
    partitions are staged first, and an interrupted overwrite is completed from the staged data on the next access.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    day_column: str

    def read(self) -> DataFrame:
        """Read all rows."""
        self._complete_replacement()
        return read_table(self.spark, self.path, self.schema)

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Read only the day partitions that occur in ``rows``."""
        self._complete_replacement()
        return read_days(self.path, self.schema, self.day_column, rows)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new rows and replace rows with matching keys. Stored rows are not shuffled if ``changes`` is small."""
        if not exists(self.spark, self.path):
            replace_partitions(
                cluster_by_day(changes, self.day_column), self.path, [self.day_column]
            )
            return
        with cached(changes):
            changed_keys = changes.select(F.struct(*self.keys).alias("changed"))
            unchanged = self.read_days_of(changes).join(
                changed_keys, F.struct(*self.keys) == F.col("changed"), "left_anti"
            )
            merged = unchanged.unionByName(cluster_by_day(changes, self.day_column))
            merged.write.mode("overwrite").parquet(self._merged)
        write_marker_file(self.spark, self._status, "replacing")
        self._complete_replacement()

    @property
    def _merged(self) -> str:
        return f"{self.path}/_upsert/merged"

    @property
    def _status(self) -> str:
        return f"{self.path}/_upsert/status"

    def _complete_replacement(self) -> None:
        if read_marker_file(self.spark, self._status) == "replacing":
            replace_partitions(
                read_table(self.spark, self._merged, self.schema),
                self.path,
                [self.day_column],
            )
            write_marker_file(self.spark, self._status, "done")
