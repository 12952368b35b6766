"""Test the session helpers and that they preserve the caller's SparkSession configuration."""

import threading
from types import SimpleNamespace

import pytest

from emberquake.session import (
    PREFERRED_SETTINGS,
    create_session,
    preferred_settings,
    run_concurrently,
    shared_folder,
)
from emberquake.sources.tables import load_table


def test_create_session_overrides_only_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "Asia/Kolkata")
    settings("spark.sql.autoBroadcastJoinThreshold", "1m")
    create_session()
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "1m"


def test_reading_and_streaming_do_not_leak_tuning_into_external_session(
    spark, tables_of
):
    external_session = spark.newSession()
    load_table(external_session, tables_of("awkward"), "places")
    with preferred_settings(external_session):
        assert {
            name: external_session.conf.get(name) for name in PREFERRED_SETTINGS
        } == PREFERRED_SETTINGS
    assert {external_session.conf.get(name, None) for name in PREFERRED_SETTINGS} == {
        None
    }
    assert external_session.conf.get("spark.sql.session.timeZone") == "UTC"


def make_mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
