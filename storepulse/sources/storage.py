"""Utilities for the cluster's shared storage, on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from storepulse.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNLIMITED_FILE_AGE = "36500d"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return spark.sparkContext.getCheckpointDir()


def generate_output_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for runs without an explicit output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/storepulse-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = generate_output_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table that survives executor loss, and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed, columnar and has size statistics. Spark therefore broadcasts it
    only if it is small, and otherwise reshuffles it, which lets adaptive query execution split skewed keys when
    a DataFrame is joined with its own aggregate.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, is_reused: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame that feeds multiple outputs for the duration of a ``with`` block."""
    if rows.is_cached or not is_reused:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
    **options: bool,
) -> DataFrame:
    """Read a directory or a single file as a stream. New files are picked up regardless of modification time."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The streaming file source only accepts directories and glob patterns.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_marker_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    write_file(spark, path, text.encode())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_marker_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class MarkerStore:
    """A small JSON record on shared storage. Writes alternate between two files, so a crash leaves one intact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._version, self._text = 0, "{}"
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                version, record = json.loads(
                    read_marker_file(spark, f"{path}/{slot}.json")
                )
                self._version, self._text = max(
                    (self._version, self._text), (version, json.dumps(record))
                )

    def read(self) -> dict:
        """Return the latest record, or an empty dict if none has been written."""
        return json.loads(self._text)

    def write(self, record: dict) -> None:
        """Write a new version of the record."""
        version = self._version + 1
        write_marker_file(
            self._spark,
            f"{self._path}/{version % 2}.json",
            json.dumps([version, record]),
        )
        self._version, self._text = version, json.dumps(record)


def pin_parameters(spark: SparkSession, path: str, **parameters: object) -> None:
    """Record the parameters that stored state depends on, and raise if a previous run used different values."""
    current_params = ", ".join(
        f"{name}={value!r}" for name, value in sorted(parameters.items())
    )
    stored_params = read_marker_file(spark, path)
    if not stored_params:
        write_marker_file(spark, path, current_params)
    elif stored_params != current_params:
        raise ValueError(
            f"the state at {path} was built with {stored_params}; use a new location for {current_params}"
        )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
