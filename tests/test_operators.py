"""Test the generic operators against pure-Python references on heavily skewed data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from emberquake.operators.components import component_roots
from emberquake.operators.graphs import label_connected_areas, find_roots
from emberquake.operators.joins import lookup_join, prefilter_by_keys, anti_join
from emberquake.operators.quota import Quota
from emberquake.operators.ranking import exact_percentiles, top_k, top_k_per_group
from emberquake.operators.sampling import stratified_sample
from emberquake.operators.sequences import (
    SLICE_COLUMN,
    fill_periods,
    with_ordered_slices,
    value_runs,
)
from emberquake.operators.throttle import Throttle
from emberquake.sources.tables import create_local_table
from tests.brute_force import flood_fill
from tests.support import assert_same_rows, get_explain_plan, collect_sorted_rows


@pytest.fixture
def many_slices(settings):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def assert_quota_matches_reference(spark, records, **quota_options):
    """Check Quota against a sequential Python reference and return the poll count per segment."""
    admitted, expected = defaultdict(set), []
    for (source, _), poll_rows in groupby(records, key=lambda row: row[:2]):
        limit = len(admitted[source]) + 3
        for row in poll_rows:
            if len(admitted[source]) < limit and row[3] not in admitted[source]:
                admitted[source].add(row[3])
                expected.append(row)
    shuffled = random.Random(0).sample(records, len(records))
    df = create_local_table(spark, shuffled, "source STRING, poll INT, at INT, key INT")
    quota = Quota(
        source=["source"],
        poll=["poll"],
        position="at",
        key="key",
        limit=3,
        **quota_options,
    )

    assert_same_rows(collect_sorted_rows(quota.admit(df)), expected)
    segments_df = quota.stretches(df, quota.first_sightings(df), quota.patience)
    return [
        poll_count
        for _, poll_count in collect_sorted_rows(
            segments_df.groupBy("_stretch").count()
        )
    ]


@pytest.mark.parametrize("patience", [1, 32])
def test_quota_matches_sequential_reference(spark, settings, patience):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    records = [
        (source, poll, position, poll // 10 * 100 + rng.randrange(60))
        for source, poll_count in (("hot", 120), ("other", 20), ("single", 1))
        for poll in range(poll_count)
        for position in range(rng.choice([1, 4, 40]))
    ]
    assert_quota_matches_reference(spark, records, patience=patience, task_sightings=15)


@pytest.mark.parametrize("limit, patience", [(3, 1), (0, 32), (99, 32)])
def test_quota_reports_deferred_keys_per_poll(spark, limit, patience):
    rng, records, expected = random.Random(2), [], []
    for source, poll_count in (("hot", 30), ("single", 1)):
        admitted = set()
        for poll in range(poll_count):
            keys = [
                poll // 6 * 100 + rng.randrange(25) for _ in range([20, 2, 9][poll % 3])
            ]
            records += [(source, poll, *entry) for entry in enumerate(keys)]
            new_keys = [key for key in dict.fromkeys(keys) if key not in admitted]
            admitted.update(new_keys[:limit])
            expected += [
                (source, poll, keys.index(key), key, key not in admitted)
                for key in new_keys
            ]
    df = create_local_table(spark, records, "source STRING, poll INT, at INT, key INT")
    quota_options = {"limit": limit, "patience": patience, "task_sightings": 15}
    quota = Quota(
        source=["source"], poll=["poll"], position="at", key="key", **quota_options
    )
    assert_same_rows(collect_sorted_rows(quota.admit(df, with_deferred=True)), expected)


def test_key_repeated_in_every_poll_does_not_merge_hot_source_segments(spark):
    records = [
        ("hot", poll, position, key)
        for poll in range(720)
        for position, key in enumerate(
            [*range(poll // 6 * 10, poll // 6 * 10 + 10), -1]
        )
    ]
    segment_sizes = assert_quota_matches_reference(spark, records)
    assert len(segment_sizes) > 110 and max(segment_sizes) == 36


def test_only_polls_after_burst_are_processed_sequentially(spark):
    def get_poll_keys(poll):
        return [
            *range(poll, poll + 3),
            *(range(1000, 1010) if 200 <= poll < 210 else ()),
        ]

    records = [
        ("hot", poll, *entry)
        for poll in range(500)
        for entry in enumerate(get_poll_keys(poll))
    ]
    assert assert_quota_matches_reference(spark, records) == [4 + 32]


def test_component_roots_flattens_long_path_and_hub(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(200, 300)] * 2
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 999)
    ]
    assert (
        collect_sorted_rows(
            component_roots(create_local_table(spark, edges, "node LONG, root LONG"))
        )
        == expected
    )


def test_area_too_large_for_final_tile_is_not_sent_to_single_task(spark, monkeypatch):
    monkeypatch.setattr("emberquake.operators.graphs._FIRST_TILE_BITS", 64)
    cells_df = spark.range(12).selectExpr(
        "0 AS layer", "id DIV 6 * 3 AS cell_lat", "id AS cell_lon"
    )
    areas_df = (
        label_connected_areas(cells_df, columns=360, task_edges=2)
        .groupBy("area_lat", "area_lon")
        .count()
    )
    assert collect_sorted_rows(areas_df) == [(0, 0, 6), (3, 6, 6)]


def test_value_runs_are_merged_across_slices(spark, many_slices):
    rng = random.Random(2)
    series = {
        "flipping": rng.choices([1, 2, None], k=300),
        "steady": [None] * 400 + [5] * 3,
        "single": [7],
    }
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        start = 0
        for run_number, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    start,
                    end if values[end:] else None,
                    end - start,
                )
            )
            start = end
    df = spark.createDataFrame(rows, "key STRING, at INT, value INT")

    slices_df = (
        with_ordered_slices(df, ["key"], ["at"])
        .filter("key = 'steady'")
        .select(SLICE_COLUMN)
    )
    assert slices_df.distinct().count() > 2
    assert_same_rows(
        collect_sorted_rows(value_runs(df, ["key"], ["at"], ["value"])), expected
    )


def test_hot_key_is_throttled_across_slices(spark, many_slices, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(4)
    burst = [
        (300, 9.0),
        *[(301, 5.0)] * 700,
        (302, 9.5),
        *[(302, math.nan)] * 500,
        (362, 1.0),
    ]
    series = {
        "hot": [(second, rng.random()) for second in range(300)] + burst,
        "unmeasured": [(second // 2, None) for second in range(500)],
        "single": [(7, 1.0)],
    }
    rows = [
        (key, position, *event)
        for key in series
        for position, event in enumerate(series[key], start=1)
    ]
    last_admitted, expected = {}, []
    for key, position, second, strength in rows:
        strength = math.nan if strength is None else strength
        if (
            key not in last_admitted
            or second >= last_admitted[key][0] + 60
            or strength > last_admitted[key][1]
        ):
            last_admitted[key] = second, strength
            expected.append((key, position, position))
    shuffled = rng.sample(rows, len(rows))
    events_df = create_local_table(
        spark, shuffled, "key STRING, at INT, second INT, strength DOUBLE"
    )
    events_df = events_df.withColumn("time", F.timestamp_seconds("second"))
    throttle = Throttle(
        keys=["key"],
        order=["at"],
        time="time",
        strength="strength",
        quiet=timedelta(minutes=1),
    )

    slices_df = (
        with_ordered_slices(events_df, ["key"], ["at"])
        .filter("key = 'hot'")
        .select(SLICE_COLUMN)
    )
    assert slices_df.distinct().count() > 4
    assert_same_rows(
        collect_sorted_rows(throttle.admit(events_df).select("key", "at", "number")),
        expected,
    )
    assert throttle.admit(events_df.limit(0)).isEmpty()


def test_percentiles_are_exact(spark, many_slices):
    rng = random.Random(3)
    groups = {
        "hot": [rng.randint(-500, 500) for _ in range(2000)] + [7] * 1000,
        "twenty": list(range(20)),
        "one": [4],
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        spark.createDataFrame(counts, "key STRING, x LONG, n LONG"),
        ["key"],
        "x",
        "n",
        percentiles,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[(len(values) * pct + 99) // 100 - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_fill_periods_zero_fills_missing_periods(spark):
    counts_df = spark.createDataFrame(
        [("a", 2, 5), ("b", 9, 1)], "key STRING, month INT, n LONG"
    )
    filled_df = fill_periods(counts_df, ["key"], "month", range(1, 3))
    assert collect_sorted_rows(filled_df) == [
        ("a", 1, 0),
        ("a", 2, 5),
        ("b", 1, 0),
        ("b", 2, 0),
    ]


@pytest.mark.parametrize("task_edges", [1_000_000, 12])
def test_connected_areas_match_flood_fill(spark, task_edges):
    rng = random.Random(4)
    latitude_band = {(0, 500, col) for col in range(-180, 180) if col != 0}
    diagonal_chain = {(19_000 + step, -step, 7) for step in range(300)}
    noise = set(
        rng.sample(list(product(range(-2, 3), range(-9, 9), range(55, 75))), 200)
    )
    nodes = latitude_band | diagonal_chain | noise
    cells_df = spark.createDataFrame(
        list(nodes), "layer INT, cell_lat INT, cell_lon INT"
    )

    expected = [(*node, *min(area)) for area in flood_fill(nodes, 360) for node in area]
    assert_same_rows(
        collect_sorted_rows(label_connected_areas(cells_df, 360, task_edges)), expected
    )


def test_find_roots_handles_long_chain_and_star_graph(spark):
    edges = [(node, node - 1) for node in range(1, 41)] + [
        (node, 100) for node in range(101, 200)
    ]
    roots_df = find_roots(spark.createDataFrame(edges, "id INT, parent_id INT"))
    expected = [
        (node, parent, *((0, node) if node < 100 else (100, 1)))
        for node, parent in edges
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_top_k_is_ordered_and_breaks_ties_by_name(spark):
    counts_df = spark.createDataFrame(
        list(zip("cabZz", [1, 1, 1, 1, 2])), "name STRING, n INT"
    )
    ranked = top_k(counts_df, [F.desc("n"), "name"], 3).collect()
    assert [(row.rank_no, row.name) for row in ranked] == [(1, "z"), (2, "Z"), (3, "a")]


def test_group_limit_applies_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") > 10)
    assert "Partial" in get_explain_plan(top_k_per_group(df, ["key"], ["id"], 3))


def test_lookup_join_with_own_aggregate_splits_skewed_partition(spark, settings):
    settings("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 30_000, 1, 8).withColumn("key", F.least("id", F.lit(3_000)))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_explain_plan(joined_df)


def test_anti_join_ignores_null_keys_on_right_side(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "id STRING")
    seen_df = spark.createDataFrame([("a",), ("a",), (None,)], "id STRING")
    assert collect_sorted_rows(anti_join(df, seen_df, ["id"])) == [("b",), ("b",)]


def test_stratified_sample_is_deterministic_and_unbiased_for_duplicates(spark):
    # In each of 40 strata, half of the 1,000 rows are duplicates of one row.
    value = F.least(F.floor(F.col("id") / 40), F.lit(500))
    df = spark.range(40_000).select(
        F.pmod("id", F.lit(40)).alias("stratum"), value.alias("x")
    )
    sample = collect_sorted_rows(stratified_sample(df, "stratum", 100))

    assert {row[:4] for row in sample} == set(
        product(range(40), range(1, 101), [1000], [10.0])
    )
    sample_counts = Counter((row[0], row[-1]) for row in sample)
    assert sum(
        sample_counts.pop((stratum, 500)) for stratum in range(40)
    ) == pytest.approx(2000, abs=120)
    assert set(sample_counts.values()) == {1}
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(3), "stratum", 100))
        == sample
    )


def test_large_table_is_prefiltered_by_small_batch_without_shuffle(spark):
    table_df = spark.range(1000).select(F.col("id").cast("string"))
    batch_df = create_local_table(
        spark, [("7",), ("7",), ("999",), ("new",), (None,)], "id STRING"
    )
    filtered_df = prefilter_by_keys(table_df, batch_df, ["id"])
    assert "hashpartitioning" not in get_explain_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [("7",), ("999",)]
    assert prefilter_by_keys(table_df, batch_df, ["id"], limit=4).count() == 1000
