"""Test spatial joins against brute force, using layouts chosen to cover every branch."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberquake.analytics import faults
from emberquake.analytics.geocoding import Geocoder
from emberquake.operators import joins, nearest
from emberquake.operators.blocks import WorkLimits
from emberquake.operators.nearest import SiteIndex, nearest_point
from emberquake.operators.proximity import Neighbourhood
from emberquake.operators.radius import lines_within_degrees, sites_within_km
from tests.support import (
    assert_same_rows,
    haversine_km,
    get_explain_plan,
    collect_sorted_rows,
    collect_stage_metrics,
    make_table_df,
)

HOUR_US = 3_600_000_000


def generate_clustered_points(rng, count, centres, std_dev):
    """Generate random points around the given centres, normalized to valid lat/lon ranges."""
    points = rng.choice(centres, count) + rng.normal(0, std_dev, (count, 2))
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def make_points_df(spark, points, id_col, *coord_cols):
    points_pdf = pd.DataFrame(points, columns=list(coord_cols))
    return spark.createDataFrame(points_pdf.rename_axis(id_col).reset_index())


@pytest.fixture(scope="module")
def gazetteer():
    """Return two dense clusters, sparse points, a tie-heavy ring and lattice, and an out-of-range point."""
    rng = np.random.default_rng(1)
    angles = np.linspace(0, 2 * math.pi, 40, endpoint=False)
    lattice = [(lat, lon) for lat in range(-40, -36) for lon in range(4)] * 2
    return np.vstack(
        [
            generate_clustered_points(rng, 500, [(48, 2), (-33, 179.9)], 0.2),
            rng.uniform((-60, -180), (70, 180), (100, 2)),
            np.column_stack([np.sin(angles), np.cos(angles)]),
            lattice,
            [(100, 300)],
        ]
    )


@pytest.mark.parametrize("small_tasks", [False, True])
def test_nearest_place_equals_brute_force(spark, gazetteer, small_tasks, monkeypatch):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.uniform((-90, -180), (90, 180), (2000, 2)),
            rng.uniform(-1000, 1000, (200, 2)),
            generate_clustered_points(rng, 1000, [(48, 2), (-33, 179.9), (0, 0)], 0.3),
            [(-38.5, 1.5), (-38, 1), (90, 180), (-90, -180), (64, 128), (math.inf, 0)],
        ]
    )
    if small_tasks:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    sites_df = make_points_df(spark, gazetteer, "place_id", "lat", "lon")
    index = SiteIndex.build(sites_df, task_sites=400 if small_tasks else 10_000)

    result_df = nearest_point(
        make_points_df(spark, points, "id", "latitude", "longitude"), index
    )

    squared_distances = ((points[:, None] - gazetteer) ** 2).sum(axis=2)
    expected = zip(
        range(len(points)),
        squared_distances.argmin(axis=1),
        np.sqrt(squared_distances.min(axis=1)),
    )
    assert ("BroadcastHashJoin" in get_explain_plan(result_df)) != small_tasks
    assert_same_rows(
        collect_sorted_rows(result_df.select("id", "site.place_id", "distance_deg")),
        list(expected),
    )


@pytest.mark.parametrize("broadcast_rows", [2_000, 40], ids=["own_cell", "cell_around"])
def test_saved_index_too_large_to_broadcast_shuffles_one_row_per_point(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    rng = np.random.default_rng(7)
    sites, points = (
        generate_clustered_points(rng, 600, [(48, 2), (-33, -70)], 3) for _ in range(2)
    )
    SiteIndex.build(make_points_df(spark, sites, "place_id", "lat", "lon")).save(
        f"{tmp_path}/index"
    )
    index = SiteIndex.load(spark, f"{tmp_path}/index")
    shuffle_counts = []

    def spy_lookup_join(df, *args):
        shuffle_counts.append(df.count())
        return joins.lookup_join(df, *args)

    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(nearest, "lookup_join", spy_lookup_join)
    result_df = nearest_point(
        make_points_df(spark, points, "id", "latitude", "longitude"), index
    )

    expected = ((points[:, None] - sites) ** 2).sum(axis=2).argmin(axis=1)
    assert collect_sorted_rows(result_df.select("id", "site.place_id")) == list(
        enumerate(expected)
    )
    assert shuffle_counts == [600] and "BroadcastHashJoin LeftSemi" in get_explain_plan(
        result_df
    )


@pytest.mark.parametrize(
    ("places", "country"),
    [
        ([], "Unknown"),
        ([{"place_id": 1, "lat": 0.0, "lon": -170.0, "cc": "FAR"}], "FAR"),
    ],
)
def test_geocoder_has_no_distance_limit_and_preserves_all_rows(spark, places, country):
    points = [(1.0, 179.0), (1.0, 179.0), (None, 1.0), (math.nan, 1.0)]
    geocoded_df = Geocoder(make_table_df(spark, "places", places)).with_country(
        spark.createDataFrame(points, "latitude DOUBLE, longitude DOUBLE")
    )
    assert [row[-1] for row in collect_sorted_rows(geocoded_df)] == [
        "Unknown",
        country,
        country,
        "Unknown",
    ]


def test_equidistant_sites_do_not_inflate_index(spark):
    colocated_places = [
        {"place_id": i, "lat": 1.0, "lon": 2.0} for i in range(500, 0, -1)
    ]
    place_index = SiteIndex.build(
        make_table_df(spark, "places", colocated_places).select(
            "place_id", "lat", "lon"
        )
    )
    shared_origin_faults = [
        {
            "fault_id": i,
            "trace": [{"lat": 0.0, "lon": 0.0}, {"lat": 1.0, "lon": i / 100}],
        }
        for i in range(1, 51)
    ]
    faults_df = make_table_df(spark, "fault_lines", shared_origin_faults)
    point_df = make_points_df(spark, [(-40.0, -30.0)], "id", "latitude", "longitude")

    assert (
        place_index.size < 600
        and SiteIndex.build(faults.fault_segments(faults_df)).size < 30_000
    )
    assert collect_sorted_rows(
        nearest_point(point_df, place_index).select("site.place_id")
    ) == [(1,)]
    assert collect_sorted_rows(faults.nearest_fault(point_df, faults_df)) == [
        (0, 1, 50.0)
    ]


@pytest.fixture(scope="module")
def fault_map(spark):
    """Return random quakes, the fault traces they surround, and the quake-to-trace distance matrix."""
    rng = np.random.default_rng(3)
    traces = [
        rng.uniform(-60, 60, 2) + rng.normal(0, step, (vertex_count, 2)).cumsum(axis=0)
        for step, vertex_count in [
            (0.02, 300),
            (1, 1),
            *[(0.5, 12)] * 20,
            *[(25, 3)] * 4,
        ]
    ]
    traces.append(traces[2][::-1])
    points = np.vstack(
        [
            generate_clustered_points(rng, 700, np.vstack(traces), std_dev)
            for std_dev in (0.3, 40)
        ]
    )

    def compute_distances(trace):
        starts = trace
        vectors = np.diff(trace, axis=0, append=trace[-1:])
        offsets = points[:, None] - starts
        projection = (offsets * vectors).sum(axis=2) / np.maximum(
            (vectors**2).sum(axis=1), 1e-99
        )
        return np.linalg.norm(
            offsets - projection.clip(0, 1)[..., None] * vectors, axis=2
        ).min(axis=1)

    fault_rows = [
        {"fault_id": i, "trace": [{"lat": lat, "lon": lon} for lat, lon in trace]}
        for i, trace in enumerate(traces)
    ]
    distances = np.column_stack([compute_distances(trace) for trace in traces])
    quakes_df = make_points_df(spark, points, "id", "latitude", "longitude")
    return quakes_df, make_table_df(spark, "fault_lines", fault_rows), distances


def test_nearest_fault_equals_brute_force(fault_map):
    quakes_df, faults_df, distances = fault_map
    min_dists = distances.min(axis=1)
    expected = zip(
        range(len(min_dists)),
        (distances <= min_dists[:, None] + 1e-9).argmax(axis=1),
        min_dists,
    )
    assert_same_rows(
        collect_sorted_rows(faults.nearest_fault(quakes_df, faults_df)), list(expected)
    )


def test_lines_within_degrees_equals_brute_force(fault_map):
    quakes_df, faults_df, distances = fault_map
    pairs_df = lines_within_degrees(
        quakes_df, faults.fault_segments(faults_df), "fault_id", 0.5
    )
    assert collect_sorted_rows(pairs_df.select("id", "fault_id")) == list(
        zip(*np.nonzero(distances <= 0.5))
    )


def test_radius_join_works_across_antimeridian_and_pole(spark):
    rng = np.random.default_rng(4)
    points, sites = (
        generate_clustered_points(rng, 200, [(0, 180), (89.5, 0), (45, 9)], 1)
        for _ in range(2)
    )
    pairs_df = sites_within_km(
        make_points_df(spark, points, "id", "latitude", "longitude"),
        make_points_df(spark, sites, "place_id", "lat", "lon"),
        100,
    )
    expected = [
        (point_id, site_id, distance)
        for point_id, point in enumerate(points)
        for site_id, site in enumerate(sites)
        if (distance := haversine_km(*point, *site)) <= 100
    ]
    assert_same_rows(
        collect_sorted_rows(pairs_df.select("id", "place_id", "distance_km")), expected
    )


@pytest.fixture(scope="module")
def swarm():
    """Return events on whole hours to force ties, a third of them at one point on the antimeridian."""
    rng = np.random.default_rng(5)
    points = np.vstack(
        [
            generate_clustered_points(rng, 400, [(0, 180), (89.9, 0)], 0.3),
            [(0, 180)] * 200,
        ]
    )
    events_pdf = pd.DataFrame(points, columns=["latitude", "longitude"])
    return events_pdf.assign(
        time_us=rng.integers(0, 72, len(points)) * HOUR_US,
        strength=rng.integers(0, 12, len(points)) / 2,
        weight=rng.integers(1, 4, len(points)),
        label=[f"e{i}" for i in range(len(points))],
    )


def find_matches_brute_force(search, events_pdf):
    """Scan all events and map each one that matches the search to its distance in km."""
    return {
        event: distance
        for event in events_pdf.itertuples()
        if search.from_us <= event.time_us <= search.to_us
        and search.above < event.strength < search.below
        and (distance := haversine_km(search.latitude, search.longitude, *event[1:3]))
        <= 50
    }


WORK_LIMIT_CASES = [
    WorkLimits(),
    WorkLimits(task_pairs=300, crowd=2, box_events=8, pass_pairs=0),
    WorkLimits(task_pairs=300),
]


@pytest.mark.parametrize(
    "limits",
    [*WORK_LIMIT_CASES, WorkLimits(task_pairs=30, crowd=3)],
    ids=["direct", "refined", "shared_out", "matrices"],
)
def test_summaries_equal_brute_force(spark, swarm, limits):
    origins_pdf = swarm[::4]
    searches_pdf = origins_pdf[["latitude", "longitude"]].assign(
        search_id=[min(i, 20 + i // 3, 60) for i in range(len(origins_pdf))],
        from_us=origins_pdf.time_us + 1,
        to_us=origins_pdf.time_us + 24 * HOUR_US,
        early_us=31 * HOUR_US,
        above=-math.inf,
        below=origins_pdf.strength,
    )
    neighbourhood = Neighbourhood(50, timedelta(hours=24), limits)

    result_df = neighbourhood.summarize(
        *map(spark.createDataFrame, (searches_pdf, swarm)), nearest=True
    )

    expected = []
    for search_id, group_pdf in searches_pdf.groupby("search_id"):
        hits = [
            hit
            for search in group_pdf.itertuples()
            for hit in find_matches_brute_force(search, swarm).items()
        ]
        events = {event for event, _ in hits}
        expected.append(
            (
                search_id,
                sum(event.weight for event in events),
                sum(event.weight for event in events if event.time_us <= 31 * HOUR_US),
                min((event.time_us for event in events), default=None),
                max((event.strength for event in events), default=None),
                min((distance for _, distance in hits), default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize(
    "limits", WORK_LIMIT_CASES, ids=["direct", "stepwise", "shared_out"]
)
def test_latest_match_equals_brute_force(spark, swarm, limits):
    searches_pdf = swarm[["latitude", "longitude"]].assign(
        search_id=swarm.label,
        from_us=swarm.time_us - 24 * HOUR_US,
        to_us=swarm.time_us - 1,
        above=swarm.strength,
        below=math.inf,
    )
    neighbourhood = Neighbourhood(50, timedelta(hours=24), limits)

    result_df = neighbourhood.latest(*map(spark.createDataFrame, (searches_pdf, swarm)))

    expected = [
        (
            search.search_id,
            min((-hit.time_us, -hit.strength, hit.label) for hit in hits)[-1],
        )
        for search in searches_pdf.itertuples()
        if (hits := find_matches_brute_force(search, swarm))
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def make_lookback_searches(events_pdf):
    """Build one search per event for stronger events in the preceding 24 hours."""
    return events_pdf[["latitude", "longitude"]].assign(
        search_id=events_pdf.label,
        from_us=events_pdf.time_us - 24 * HOUR_US,
        to_us=events_pdf.time_us - 1,
        above=events_pdf.strength,
        below=math.inf,
    )


def test_dense_cluster_does_not_inflate_latest_match_shuffle(spark, swarm):
    neighbourhood = Neighbourhood(
        50, timedelta(hours=24), WorkLimits(crowd=2, pass_pairs=0)
    )
    input_dfs = list(map(spark.createDataFrame, (make_lookback_searches(swarm), swarm)))
    shuffle_counts = collect_stage_metrics(
        spark, lambda: neighbourhood.latest(*input_dfs).collect(), "shuffleWriteRecords"
    )
    assert sum(shuffle_counts) < 10 * len(swarm)


def test_latest_match_is_selected_across_all_block_splits(spark, swarm):
    searches_pdf = make_lookback_searches(swarm).assign(below=swarm.strength + 1.5)
    searches_pdf.loc[::50, "latitude"] = -45.0
    neighbourhood = Neighbourhood(50, timedelta(hours=24), WorkLimits(task_rows=100))

    result_df = neighbourhood.latest(*map(spark.createDataFrame, (searches_pdf, swarm)))

    expected = [
        (
            search.search_id,
            min((-hit.time_us, -hit.strength, hit.label) for hit in hits)[-1],
        )
        for search in searches_pdf.itertuples()
        if (hits := find_matches_brute_force(search, swarm))
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_sparse_searches_join_with_low_replication_and_small_tasks(spark):
    points = generate_clustered_points(np.random.default_rng(6), 4000, [(40, 40)], 20)
    events_df = make_points_df(spark, points, "label", "latitude", "longitude")
    events_df = events_df.withColumns(
        {"time_us": F.col("label") * 777_777_777, "strength": F.lit(1.0)}
    )
    searches_df = events_df.selectExpr(
        *("label AS search_id", "latitude", "longitude", "0D AS above", "2D AS below"),
        *("time_us - 2000000 AS from_us", "time_us + 2000000 AS to_us"),
    )
    neighbourhood = Neighbourhood(10, timedelta(seconds=4), WorkLimits(task_rows=300))

    result_df = neighbourhood.labels(searches_df, events_df)

    assert max(
        collect_stage_metrics(spark, result_df.count, "shuffleWriteRecords")
    ) < 3 * len(points)
    assert (
        max(collect_stage_metrics(spark, result_df.count, "numTasks"))
        >= 2 * len(points) / 300
    )
    assert collect_sorted_rows(result_df) == [
        (label, label) for label in range(len(points))
    ]


@pytest.mark.parametrize("limits", WORK_LIMIT_CASES[:2], ids=["roomy", "tight"])
def test_labels_equal_brute_force(spark, swarm, limits):
    searches_pdf = make_lookback_searches(swarm[::6])
    neighbourhood = Neighbourhood(50, timedelta(hours=24), limits)
    result_df = neighbourhood.labels(*map(spark.createDataFrame, (searches_pdf, swarm)))
    assert collect_sorted_rows(result_df) == sorted(
        (search.search_id, hit.label)
        for search in searches_pdf.itertuples()
        for hit in find_matches_brute_force(search, swarm)
    )
