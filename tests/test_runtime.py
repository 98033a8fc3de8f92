from __future__ import annotations

from unittest import mock

import pytest

from tests.support import get_query_plan, session_settings
from tillhouse.operators.joins import (
    BROADCAST_KEY_LIMIT,
    broadcast_if_small,
    prefilter_by_keys,
)
from tillhouse.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    map_concurrently,
    new_scratch_path,
)


def mock_cluster_session(conf):
    """Return a mock SparkSession on YARN with the given configuration."""
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/")
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_cluster_session({}), "x")


def test_scratch_path_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_cluster_session({})
    session.sparkContext.master = "local[2]"
    assert new_scratch_path(session, "x").startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_checkpointed_dataframe_can_be_joined_to_its_source(spark, adaptive):
    source_df = spark.range(6).selectExpr("CAST(id % 3 AS STRING) AS code")
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert (
            source_df.groupBy("code")
            .count()
            .join(materialize(source_df.distinct()), "code", "left")
            .count()
            == 3
        )


def test_concurrent_actions_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        assert (
            map_concurrently(spark, sc.getLocalProperty, ["spark.scheduler.pool"] * 3)
            == ["loads"] * 3
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


@pytest.mark.parametrize(
    ("count", "is_broadcast"),
    [(BROADCAST_KEY_LIMIT, True), (BROADCAST_KEY_LIMIT + 1, False)],
)
def test_keys_are_broadcast_only_within_limit(cluster_like, count, is_broadcast):
    df = cluster_like.range(100)
    keys_df = cluster_like.range(5)
    for joined_df in (
        df.join(broadcast_if_small(keys_df, count), "id"),
        prefilter_by_keys(df, keys_df, count).join(keys_df, "id"),
    ):
        assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 5
