"""Tests for upserts, routed outputs and shared storage."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from storepulse.sources import sinks
from storepulse.sources.storage import generate_output_path, get_checkpoint_dir
from tests.support import make_df, collect_rows, session_settings

SCHEMA = "key bigint, value string, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    table = sinks.UpsertTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], "day")
    table.upsert(
        make_df(
            spark,
            SCHEMA,
            [(1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", TUESDAY)],
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    monday_partition = tmp_path / "table" / f"day={MONDAY}"
    original_files = set(monday_partition.iterdir())
    table.upsert(make_df(spark, SCHEMA, [(3, "new", TUESDAY), (4, "new", TUESDAY)]))
    table.upsert(make_df(spark, SCHEMA, []))
    assert collect_rows(table.read(), "key", "value") == Counter(
        [(1, "old"), (2, "old"), (3, "new"), (4, "new")]
    )
    assert set(monday_partition.iterdir()) == original_files


def test_upsert_failure_during_partition_overwrite_loses_no_rows(spark, table):
    original_replace = sinks.replace_partitions

    def replace_partially_and_fail(df, path, partition_by):
        original_replace(df.where("key = 3"), path, partition_by)
        raise OSError("made-up crash")

    with mock.patch.object(
        sinks, "replace_partitions", replace_partially_and_fail
    ), pytest.raises(OSError):
        table.upsert(make_df(spark, SCHEMA, [(3, "new", TUESDAY)]))
    assert collect_rows(table.read(), "key", "value") == Counter(
        [(1, "old"), (2, "old"), (3, "new")]
    )


def test_routed_write_overwrites_all_previous_outputs(spark, tmp_path):
    route = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    sinks.write_routed_outputs(spark.range(5), f"{tmp_path}/out", route)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/output=odd")) == Counter(
        [(1,), (3,)]
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert collect_rows(
            sinks.write_routed_outputs(spark.range(1), f"{tmp_path}/out", route)
        ) == Counter([(0,)])


def test_generated_output_path_is_under_checkpoint_dir(spark):
    assert generate_output_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
