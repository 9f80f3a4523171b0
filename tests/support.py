"""Shared test helpers. Timestamps are expressed as seconds since 2024-01-01 00:00 UTC."""

import io
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.operators.skew import MAX_BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF

START = datetime(2024, 1, 1, tzinfo=UTC)
START_S = int(START.timestamp())

# Force large-input query plans on small data: a few dozen rows make a key hot, and lookup joins are salted.
LARGE_INPUT_CONFIG = {HOT_KEY_ROWS_CONF: "16", MAX_BROADCAST_BYTES_CONF: "0"}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@contextmanager
def side_by_side(request, check: Callable):
    """Run ``check(case)`` concurrently for every selected test in a class and yield the futures keyed by ``case``.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(check, case) for case in cases}
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_value(value, field):
        return (
            timestamp_at(value)
            if pa.types.is_timestamp(field.type) and value is not None
            else value
        )

    return pa.table(
        [
            [convert_value(row[index], field) for row in rows]
            for index, field in enumerate(arrow_schema)
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def numbered(rows, start: int = 0) -> list[tuple]:
    """Prepend an arrival sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def write_parquet(path: Path, schema: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, converting timestamps to seconds since ``START``."""

    def normalize_value(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = df.select(*columns or df.columns).toArrow()
    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as a DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_types = _get_column_types(connection, "actual")
        expected_types = _get_column_types(connection, "expected")
        assert (
            actual_types == expected_types
        ), f"columns {actual_types} instead of {expected_types}"

        columns = ", ".join(
            f'CAST("{name}" AS {"DECIMAL(38, 7)" if dtype == "DOUBLE" else dtype})'
            for name, dtype in actual_types.items()
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            examples = extra_rows.limit(3).fetchall()
            assert (
                not examples
            ), f"only in the {left} rows {list(actual_types)}: {examples}"
        return connection.sql("SELECT count(*) FROM actual").fetchall()[0][0]


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: str
) -> dict[str, str]:
    schema_rows = connection.sql(f"DESCRIBE {table}").fetchall()
    return {
        name: dtype.removesuffix(" WITH TIME ZONE") for name, dtype, *_ in schema_rows
    }


class JobFolders:
    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root, self.files = spark, root, 0
        self.source = f"{root}/in"
        self.output = f"{root}/out"

    def add_text(self, lines: list[str], to: str = "in") -> None:
        self.files += 1
        write_lines(self.root / to / f"{self.files:03}.log", lines)

    def add(self, *events: tuple[str, int], to: str = "in") -> None:
        """Write a new file with one comma-separated line per ``(leading fields, seconds since START)`` event."""
        self.add_text(
            [f"{fields},{START_S + offset_s}" for fields, offset_s in events], to
        )

    def run(self, job, **kwargs):
        return job(self.spark, self.source, self.output, **kwargs)

    def written(self, name: str, *columns: str) -> Counter:
        if not any(Path(self.output, name).rglob("*.parquet")):
            return Counter()
        return collect_rows(self.spark.read.parquet(f"{self.output}/{name}"), *columns)

    def reports(self) -> list[str]:
        text = "".join(
            path.read_text() for path in (self.root / "out" / "reports").rglob("part-*")
        )
        return sorted(text.split("\n\n")[:-1])
