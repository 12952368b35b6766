"""Test iterative queries against brute force and approximate queries against error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import floor

import numpy as np
import pytest

from emberquake.analytics import wildfires
from emberquake.plans import dashboard, history, impact
from emberquake.sources.tables import load_table
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def folder(tables_of, dataset):
    return tables_of(dataset)


def test_fire_complexes(spark, folder, exact):
    node_counts = {
        (day.toordinal(), *cell): count
        for day, *cell, count in exact("burning_cell_days")
    }
    expected = [
        (
            date.fromordinal(min(area)[0]),
            *min(area)[1:],
            date.fromordinal(max(area)[0]),
            len({node[1:] for node in area}),
            sum(node_counts[node] for node in area),
        )
        for area in brute_force.flood_fill(set(node_counts), 5760)
    ]
    assert_same_rows(
        collect_sorted_rows(impact.fire_complexes(spark, folder)), expected
    )


def test_seismic_zones(spark, folder, exact):
    cell_counts = {(0, *cell): count for *cell, count in exact("dense_cells")}
    expected = [
        (
            *cell[1:],
            cell_counts[cell],
            *min(zone)[1:],
            len(zone),
            sum(map(cell_counts.get, zone)),
        )
        for zone in brute_force.flood_fill(set(cell_counts), 720)
        for cell in zone
    ]
    assert_same_rows(
        collect_sorted_rows(history.seismic_zones(spark, folder)), expected
    )


def test_hotspot_centers(spark, folder, exact):
    points = np.array(exact("epicentres"))
    result_df = history.hotspot_centers(spark, folder)
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force.hotspot_centres(points)
    )


def test_distinct_fire_estimates_are_within_five_percent(spark, folder, exact):
    estimates = collect_sorted_rows(impact.approx_distinct_fires(spark, folder))
    for estimate, expected in zip(
        estimates, exact("exact_distinct_fires"), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark, folder):
    def collect_estimates(fires_df):
        sketches_df = wildfires.daily_sketches(fires_df)
        return collect_sorted_rows(
            wildfires.distinct_estimates(sketches_df).drop("row_count")
        )

    fires_df = load_table(spark, folder, "fire_archive")
    assert collect_estimates(
        fires_df.union(fires_df).repartition(5)
    ) == collect_estimates(fires_df)


def test_quantile_rank_error_is_within_one_percent(spark, folder, exact):
    values_by_group = {row[:2]: row[2] for row in exact("sorted_region_values")}

    actual = collect_sorted_rows(history.approx_quake_quantiles(spark, folder))

    expected_keys = [
        (*key, pct) for key in sorted(values_by_group) for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for region, metric, pct, count, estimate in actual:
        sorted_values = values_by_group[region, metric]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 100 + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_frequent_places_are_complete_and_within_error_bound(spark, folder, exact):
    exact_counts = dict(exact("exact_place_counts"))
    total = sum(exact_counts.values())

    actual = collect_sorted_rows(impact.frequent_quake_places(spark, folder))

    assert {
        place for place in exact_counts if exact_counts[place] >= 0.002 * total
    } <= {row[0] for row in actual}
    for place, count, total_rows in actual:
        assert total_rows == total and exact_counts[place] >= 0.001 * total
        assert abs(count - exact_counts[place]) <= 0.001 * total


def test_scatter_sample_represents_each_stratum(spark, folder, exact):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in exact("scatter_population"):
        strata[floor(row[2])].append(row)
    for stratum, sample_number, size, weight, *row in collect_sorted_rows(
        dashboard.scatter_sample(spark, folder)
    ):
        samples[stratum].append(tuple(row))
        assert (sample_number, size) == (len(samples[stratum]), len(strata[stratum]))
        assert weight == size / min(size, 100)

    for stratum, rows in strata.items():
        assert len(samples[stratum]) == min(len(rows), 100)
        assert Counter(samples[stratum]) <= Counter(rows)
        depths, sample_depths = (
            np.sort([row[1] for row in group]) for group in (rows, samples[stratum])
        )
        cdf_diffs = depths.searchsorted(depths) / len(
            depths
        ) - sample_depths.searchsorted(depths) / len(sample_depths)
        assert abs(cdf_diffs).max() <= 0.25
