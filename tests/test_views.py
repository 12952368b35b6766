"""Tests for dashboard views: hand-computed results, predicate pushdown and column pruning."""

import re
from math import inf

import pytest

from emberquake.analytics import views
from emberquake.analytics.recent import filter_recent_fires, filter_recent_quakes
from emberquake.plans.catalog import QUERIES
from tests.samples import NOON, time_after_noon, make_fire_row, make_quake_row
from tests.support import (
    get_explain_plan,
    collect_sorted_rows,
    make_table_df,
    parse_utc,
)


@pytest.fixture
def quakes_with(spark):
    """Return a factory for quake DataFrames whose rows differ in only one column."""

    def build(column, values):
        return make_table_df(
            spark,
            "quake_archive",
            [make_quake_row("q") | {column: value} for value in values],
        )

    return build


def test_recent_quakes_excludes_quake_exactly_one_day_old(quakes_with):
    event_times = [
        time_after_noon(days=-1),
        time_after_noon(days=-1, milliseconds=1),
        time_after_noon(days=9),
        None,
    ]
    recent_df = filter_recent_quakes(quakes_with("event_time", event_times), NOON)
    assert collect_sorted_rows(recent_df.select("event_time")) == [
        (event_times[1],),
        (event_times[2],),
    ]


def test_reference_time_must_be_timezone_aware(quakes_with):
    with pytest.raises(ValueError, match="time zone"):
        filter_recent_quakes(quakes_with("id", ["a"]), NOON.replace(tzinfo=None))


def test_recent_fires_window_resets_at_midnight(spark):
    fires = make_table_df(
        spark,
        "fire_archive",
        [make_fire_row(1.0, 1.0, 29, acq_time="2355"), make_fire_row(2.0, 2.0, 30)],
    )
    assert collect_sorted_rows(
        filter_recent_fires(fires, parse_utc("2024-01-30 00:10")).select("latitude")
    ) == [(2.0,)]


def test_map_center_is_arithmetic_mean(quakes_with):
    assert collect_sorted_rows(
        views.map_center(quakes_with("longitude", [179.0, -179.0]))
    ) == [(20.0, 0.0)]
    assert collect_sorted_rows(views.map_center(quakes_with("longitude", []))) == []


def test_magnitude_bins_are_ordered_and_can_be_open_ended(quakes_with):
    quakes = quakes_with("magnitude", [-1, -0.5, 1, 2, 5, 5.1])
    bins = views.magnitude_histogram(quakes).collect()
    assert [row.quake_count for row in bins] == [2, 1, 0, 0, 1]
    assert collect_sorted_rows(views.magnitude_histogram(quakes, (2, inf))) == [
        (1, "(2, inf]", 2)
    ]


def test_quakes_per_minute_omits_empty_minutes(quakes_with):
    quakes = quakes_with(
        "event_time",
        [NOON, time_after_noon(seconds=59.999), time_after_noon(minutes=2)],
    )
    assert collect_sorted_rows(views.quakes_per_minute(quakes)) == [
        (NOON, 2),
        (time_after_noon(minutes=2), 1),
    ]


def test_max_depth_falls_in_last_bin(quakes_with):
    histogram = views.depth_histogram(quakes_with("depth", [0, 5, 100, None]))
    assert collect_sorted_rows(histogram) == [(0, 5, 1), (5, 10, 1), (95, 100, 1)]


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("top_quake_regions", "GreaterThan(event_time", 5),
        ("fire_heat_map", "GreaterThan(event_time", 3),
        ("fire_countries_trailing_day", "GreaterThanOrEqual(acq_date", 4),
        ("seismic_return_periods", "GreaterThan(magnitude,3.5", 5),
        ("region_monthly_trend", "LessThan(event_time", 3),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tables_of, name, pushed, columns
):
    plan = get_explain_plan(QUERIES[name](spark, tables_of("awkward")))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == columns
