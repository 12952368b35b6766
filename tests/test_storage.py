"""Test that writes are atomic and idempotent and never destroy existing data."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from emberquake import session
from emberquake.sources.batches import BatchLog, KeyedTable
from emberquake.sources.database import (
    MESSAGE_ID_COLUMNS,
    SETTINGS_PREFIX,
    Database,
    offset_range_predicates,
)
from emberquake.sources.folders import staged, create_working_folder
from emberquake.sources.tables import materialize, create_local_table, write_table
from tests.support import get_explain_plan, collect_sorted_rows


def test_failed_batch_leaves_no_rows_and_can_be_retried(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        batch_log.append(failing_df, 0)
    assert batch_log.batch_ids() == [] and batch_log.read("id LONG").count() == 0

    batch_log.append(spark.range(100), 0)
    assert batch_log.append(spark.range(5), 0).count() == 100
    assert batch_log.read("id LONG").count() == 100


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key STRING, value INT")

    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["key"], snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.upsert(make_df(("a", 3)))
    table.upsert(make_df(("b", 4), ("b", 5)))
    table.upsert(make_df(("a", 99)), batch_id=1)
    with pytest.raises(ValueError, match="Batch 3 is missing"):
        table.upsert(make_df(("a", 99)), batch_id=4)

    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        ("a", 3),
        ("b", 4),
        ("b", 5),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_cleans_up_only_batches_written_by_same_instance(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), spark.range(0).schema, ["id"], snapshot_every=5
        )

    open_table().upsert(spark.range(1, numPartitions=1))
    table = open_table()
    for i in range(1, 60):
        table.upsert(spark.range(i, i + 1, numPartitions=1))

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(60))
    assert BatchLog(spark, f"{tmp_path}/snapshots").batch_ids() == [54, 59]
    assert BatchLog(spark, f"{tmp_path}/changes").batch_ids() == [0, *range(54, 60)]


def test_keyed_table_read_prunes_partitions_by_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], 2, F.col("id") % 4
    )
    for start, end in ((0, 6), (4, 10), (0, 0), (9, 14), (0, 2)):
        table.upsert(spark.range(start, end))
    pruned_df = table.read(near=spark.range(5, 6))
    assert (
        collect_sorted_rows(pruned_df) == [(1,), (5,), (9,), (13,)]
        and table.read().count() == 14
    )
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {"part=1"}


def test_existing_folders_are_never_overwritten(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(OSError), staged(spark, f"{tmp_path}/table") as staging_path:
        spark.range(1).write.parquet(staging_path)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_materialize_keeps_size_estimates_bounded(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", get_explain_plan(df, "cost"))


def test_working_folders_are_unique_and_under_shared_folder(spark):
    first = create_working_folder(spark)
    second = create_working_folder(spark)
    assert first != second and session.shared_folder(spark) in first


def test_database_requires_jdbc_url_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark, str(tmp_path))


def test_database_repr_omits_password(spark, tmp_path, settings):
    # The URL and password are dummy values.
    settings(f"{SETTINGS_PREFIX}url", "jdbc:postgresql://example.org/hazards")
    settings(f"{SETTINGS_PREFIX}password", "made-up")
    database = Database.from_settings(spark, str(tmp_path))
    assert database.url.endswith("/hazards") and database.properties == {
        "password": "made-up"
    }
    assert "made-up" not in repr(database)


def test_offset_ranges_split_large_partition_without_overlap(spark):
    offsets_df = spark.range(5, 700, 7).toDF("msg_offset")
    messages_df = offsets_df.withColumn(
        "msg_partition", (F.col("msg_offset") > 30).cast("long")
    )
    predicates = offset_range_predicates(messages_df, range_rows=30)
    match_count = sum(
        F.expr(predicate.replace('"', "")).cast("int") for predicate in predicates
    )
    assert len(predicates) == 5 and collect_sorted_rows(
        messages_df.select(match_count).distinct()
    ) == [(1,)]


def test_insert_new_deduplicates_messages_across_batches(spark, tmp_path):
    def make_batch(*offsets):
        rows = [(offset // 3, offset, "a\0b", float("nan")) for offset in offsets]
        return create_local_table(
            spark, rows, "msg_partition LONG, msg_offset LONG, t STRING, x DOUBLE"
        )

    database = Database.from_settings(spark, str(tmp_path))
    for batch_df in (
        make_batch(1, 4),
        make_batch(0, 1, 2, 3, 4),
        make_batch(),
        make_batch(2),
    ):
        database.create_table("events", batch_df.schema)
        database.insert_new("events", batch_df)
    stored_df = database.read("events").select("msg_offset", "t", "x")
    assert collect_sorted_rows(stored_df) == [
        (offset, "a\0b", None) for offset in range(5)
    ]


@pytest.mark.parametrize(
    ("url", "refused"),
    [("jdbc:derby:x", ("x", "NaN")), ("jdbc:postgresql:x", ("t", "a\0b"))],
)
def test_only_values_unsupported_by_database_are_reported(spark, url, refused):
    rows = [(0, 1, "a\0b", float("nan")), (0, 2, "fine", 1.0), (0, 3, None, None)]
    batch_df = create_local_table(
        spark, rows, "msg_partition LONG, msg_offset LONG, t STRING, x DOUBLE"
    )
    assert collect_sorted_rows(Database(spark, url).refused_values(batch_df)) == [
        (0, 1, *refused)
    ]


def test_large_batch_is_inserted_in_small_transactions(spark, tmp_path, settings):
    settings(f"{SETTINGS_PREFIX}connections", "2")
    settings(f"{SETTINGS_PREFIX}transactionRows", "10")
    database = Database.from_settings(spark, str(tmp_path))
    batch_df = spark.range(55).selectExpr("id % 2", "id").toDF(*MESSAGE_ID_COLUMNS)
    database.create_table("events", batch_df.schema)
    database.insert_new("events", batch_df)
    assert (database.connections, database.transaction_rows, database.properties) == (
        2,
        10,
        {},
    )
    assert collect_sorted_rows(database.read("events")) == collect_sorted_rows(batch_df)


def test_insert_new_recovers_from_duplicate_key_conflict(spark, tmp_path, monkeypatch):
    batch_df = (
        spark.range(20).select(F.lit(0).cast("long"), "id").toDF(*MESSAGE_ID_COLUMNS)
    )
    database = Database.from_settings(spark, str(tmp_path))
    database.create_table("events", batch_df.schema)
    database.insert_new("events", batch_df.filter("msg_offset < 5"))
    # The first read is stale and misses those rows, as if a lost task committed them just after it.
    stale_reads = [batch_df.limit(0)]
    original_read = Database.read
    monkeypatch.setattr(
        Database,
        "read",
        lambda *args: stale_reads.pop() if stale_reads else original_read(*args),
    )

    database.insert_new("events", batch_df)

    assert collect_sorted_rows(database.read("events")) == collect_sorted_rows(batch_df)
