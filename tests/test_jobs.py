"""Tests for the output guarantees and idempotency of the batch jobs."""

import re

import pytest
from pyspark.errors import AnalysisException

from emberquake.hazards import FIRE, QUAKE
from emberquake.jobs import dashboard, maintenance
from emberquake.jobs.quarantine import quarantine
from emberquake.plans import archives
from emberquake.plans.dashboard import load_recent_fires, load_recent_quakes
from emberquake.plans.recording import RECORDED_AT, ensure_archive_folders
from emberquake.sources.fire_feed import check_fire_polls
from emberquake.sources.tables import load_table
from tests.awkward_tables import FIRE_ARCHIVE, FIRE_LINE, QUAKE_ARCHIVE
from tests.samples import make_quake_message
from tests.support import (
    assert_same_table,
    get_explain_plan,
    collect_sorted_rows,
    collect_stage_metrics,
)


@pytest.fixture
def awkward(tables_of):
    return tables_of("awkward")


def test_quarantine_preserves_all_rows_and_values(spark, awkward, tmp_path):
    polls_df = load_table(spark, awkward, "fire_polls")
    valid_df, quarantined_df = quarantine(
        check_fire_polls(polls_df), f"{tmp_path}/polls"
    )
    assert quarantined_df.count() == 3
    assert_same_table(valid_df.union(quarantined_df.drop("reason")), polls_df)


def test_quarantine_writes_both_partitions_without_in_memory_sort(spark, tmp_path):
    checked_df = spark.range(1000).selectExpr(
        "id", "if(id % 10 = 0, 'bad', NULL) AS reason"
    )
    path = f"{tmp_path}/lines"
    assert (
        max(
            collect_stage_metrics(
                spark, lambda: quarantine(checked_df, path), "peakExecutionMemory"
            )
        )
        == 0
    )
    counts_df = spark.read.parquet(path).groupBy("outcome", "reason").count()
    assert collect_sorted_rows(counts_df) == [
        ("passed", None, 900),
        ("quarantined", "bad", 100),
    ]


@pytest.mark.parametrize(
    ("merge", "name", "before"),
    [
        (archives.quake_archive_catch_up, "quake_archive", len(QUAKE_ARCHIVE)),
        (archives.fire_backfill_merge, "fire_archive", len(FIRE_ARCHIVE)),
    ],
)
def test_archive_merge_is_idempotent(spark, awkward, tmp_path, merge, name, before):
    appended_count = merge(spark, awkward, str(tmp_path)).count()
    assert appended_count > 0 and merge(spark, awkward, str(tmp_path)).count() == 0
    merged_df = spark.read.parquet(
        f"{tmp_path}/{name}", recursiveFileLookup=True, mergeSchema=True
    )
    assert merged_df.count() == before + appended_count
    assert load_table(spark, awkward, name).exceptAll(merged_df).count() == 0


def test_revision_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run_df, second_run_df = (
        archives.upsert_quake_revisions(spark, awkward, str(tmp_path)) for _ in "12"
    )
    outcomes = dict(collect_sorted_rows(first_run_df.select("id", "outcome")))
    assert [outcomes[quake_id] for quake_id in ("a", "b", "same")] == [
        "updated",
        "inserted",
        "kept",
    ]
    assert collect_sorted_rows(second_run_df.select("outcome").distinct()) == [
        ("kept",)
    ]
    assert_same_table(second_run_df.drop("outcome"), first_run_df.drop("outcome"))


def test_deduplication_accounts_for_every_row_and_is_idempotent(
    spark, awkward, tmp_path
):
    archive_df = load_table(spark, awkward, "fire_archive")
    first_run_df = maintenance.deduplicate_fires(archive_df, f"{tmp_path}/1")
    second_run_df = maintenance.deduplicate_fires(
        first_run_df.drop("copies"), f"{tmp_path}/2"
    )
    missing_key_count = spark.read.parquet(f"{tmp_path}/1/without_key").count()
    assert first_run_df.groupBy().sum("copies").first()[0] + missing_key_count == len(
        FIRE_ARCHIVE
    )
    assert_same_table(second_run_df.drop("copies"), first_run_df.drop("copies"))


def test_conversion_loads_each_file_once_and_supports_partition_pruning(
    spark, tmp_path
):
    archive_dir = tmp_path / "csv" / FIRE.archive_folder
    archive_dir.mkdir(parents=True)
    for file_name in ("part-0.csv", "part-1.csv", "part-1.csv"):
        (archive_dir / file_name).write_text(
            FIRE_LINE + FIRE_LINE.replace("-30", "-29") + "cut off\n"
        )
        maintenance.build_archive_conversion_job(
            spark, str(archive_dir.parent), f"{tmp_path}/tables"
        ).run()

    valid_df, rejected_df = maintenance.read_converted(
        spark, FIRE, f"{tmp_path}/tables"
    )
    filtered_df = valid_df.filter("event_date = DATE '2024-01-30'")
    expected_files = [(f"{FIRE.archive_folder}/part-{i}.csv",) for i in (0, 1)]
    assert (
        collect_sorted_rows(filtered_df.select("source_file"))
        == collect_sorted_rows(rejected_df.select("source_file"))
        == expected_files
    )
    assert re.search("PartitionFilters: .*2024-01-30", get_explain_plan(filtered_df))
    assert (
        maintenance.read_converted(spark, QUAKE, f"{tmp_path}/tables").passed.count()
        == 0
    )


def test_refresh_replaces_views_only_on_success(spark, awkward, tmp_path):
    archive_root = ensure_archive_folders(spark, awkward, str(tmp_path))
    output_dir = f"{tmp_path}/dashboard"
    places_df = load_table(spark, awkward, "places")
    dashboard.refresh_views(
        spark, f"{tmp_path}/no-archives", places_df, RECORDED_AT, output_dir
    )
    assert (
        collect_sorted_rows(dashboard.read_view(spark, output_dir, "fire_heat_map"))
        == []
    )

    dashboard.refresh_views(spark, archive_root, places_df, RECORDED_AT, output_dir)
    with pytest.raises(AnalysisException):
        dashboard.refresh_views(
            spark, archive_root, places_df.drop("cc"), RECORDED_AT, output_dir
        )

    assert collect_sorted_rows(
        dashboard.read_view(spark, output_dir, "fire_heat_map")
    ) == [(1.0, 0.0, 1.0, 0.0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/views/top_fire_countries")
    ) == [(1, "SS", 1)]
    assert collect_sorted_rows(
        dashboard.read_rejected_lines(spark, QUAKE, output_dir)
    ) == [("earthquake_stream/part-1 +%.csv", "cut,off")]
    assert not (tmp_path / "outside").exists()


@pytest.mark.parametrize("load", [load_recent_quakes, load_recent_fires])
def test_loader_is_idempotent(spark, awkward, tmp_path, load):
    first_result, second_result = (
        load(spark, awkward, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert len(first_result) > 0
    assert_same_table(second_result, first_result)
