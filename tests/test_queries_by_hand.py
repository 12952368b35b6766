"""Test queries on small synthetic inputs against hand-computed results."""

from datetime import date
from math import nan

import pytest

from emberquake.plans.catalog import QUERIES
from tests.samples import (
    time_after_noon,
    make_fire_detection,
    make_fire_row,
    make_fire_poll,
    make_quake_row,
    make_quake_poll,
    make_quake_feature_row,
)
from tests.support import assert_same_rows, collect_sorted_rows, parse_utc, write_tables


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


def test_feed_blind_spots(result_of):
    failed_polls = [
        make_quake_poll(70, http_status=503),
        make_quake_poll(80, body=""),
        make_quake_poll(900, body=None),
    ]
    quake_polls = [
        make_quake_poll(0),
        make_quake_poll(60),
        make_quake_poll(121),
        *failed_polls,
    ]
    fire_polls = [make_fire_poll(0), make_fire_poll(120), make_fire_poll(270)]
    assert result_of(
        "feed_blind_spots", quake_polls=quake_polls, fire_polls=fire_polls
    ) == [
        (
            "fire",
            "P/world",
            time_after_noon(minutes=120),
            time_after_noon(minutes=270),
            1800.0,
            0,
        ),
        (
            "quake",
            "one",
            time_after_noon(minutes=60),
            time_after_noon(minutes=121),
            60.0,
            2,
        ),
    ]


def test_fire_detection_losses(result_of):
    detections = [
        make_fire_detection(poll, seq) for poll in (0, 10, 91) for seq in range(120)
    ]
    detections += [
        make_fire_detection(0, 200, acq_time=959),
        make_fire_detection(0, 201, acq_time=2400),
    ]
    assert result_of("fire_detection_losses", fire_detections=detections) == [
        ("P", "world", "2024-01-30", 121, 100, 20, 1)
    ]


def test_missed_quake_alerts(result_of):
    magnitudes_by_id = {
        "up": [3.5, 3.0, 3.6],
        "down": [4.0, nan, 1.0],
        "back": [2.0, 5.0, 2.0],
    }
    features = [
        make_quake_feature_row(poll, seq, quake_id, mag=magnitude)
        for seq, (quake_id, magnitudes) in enumerate(magnitudes_by_id.items())
        for poll, magnitude in enumerate(magnitudes)
    ]
    features.append(make_quake_feature_row(3, 0, "back", mag=6.0, time_ms="soon"))
    assert result_of("missed_quake_alerts", quake_features=features) == [
        (
            "down",
            "false_alert",
            4.0,
            1.0,
            time_after_noon(),
            time_after_noon(minutes=1),
        ),
        ("up", "missed", 3.5, 3.6, time_after_noon(), time_after_noon(minutes=2)),
    ]


def test_region_rate_spikes(result_of):
    counts_by_hour = {0: 24, 24: 3, 25: 3, 26: 2}
    quakes = [
        make_quake_row(f"q{i}", event_time=time_after_noon(hours=hour, minutes=i))
        for hour, count in counts_by_hour.items()
        for i in range(count)
    ]
    assert result_of("region_rate_spikes", quake_archive=quakes * 2) == [
        ("Westland", time_after_noon(), 24, 0),
        ("Westland", time_after_noon(hours=25), 3, 3),
    ]


def test_persistent_fire_cells(result_of):
    fires = [
        make_fire_row(1.0, -0.01, day, brightness=300.0 + day)
        for day in (1, 2, 2, 3, 5, 6)
    ]
    fires += [make_fire_row(1.06, -0.06, day, brightness=nan) for day in (8, 9, 10, 11)]
    fires.append(make_fire_row(1.07, -0.01, 4))
    assert result_of("persistent_fire_cells", fire_archive=fires) == [
        (16, -1, date(2024, 1, 1), date(2024, 1, 3), 3, 4, 303.0),
        (16, -1, date(2024, 1, 8), date(2024, 1, 11), 4, 4, None),
    ]


def test_cell_month_activity(result_of):
    strong = make_quake_row("strong", 4.0, event_time=parse_utc("2014-12-31 23:59"))
    weak = make_quake_row("weak", 3.5, event_time=parse_utc("2015-02-01"))
    adjacent = make_quake_row(
        "beside", 5.0, event_time=parse_utc("2015-02-15"), latitude=19.0, longitude=15.0
    )
    rows = result_of(
        "cell_month_activity", quake_history=[strong, strong, weak, adjacent]
    )
    assert len(rows) == 2 * 108
    cell_metrics = [row[3:] for row in rows if row[:2] == (4, 2)]
    assert cell_metrics[:3] == [
        (0, 1, 1, 1, 0, 1),
        (0, 0, 1, 1, 0, 2),
        (0, 1, 2, 2, 1, 3),
    ]
    assert (cell_metrics[3], cell_metrics[12]) == (
        (0, 0, 1, 2, 0, 4),
        (0, 0, 0, 1, 0, 13),
    )
    assert [row[3:] for row in rows[:2]] == [
        (0, 0, 0, 0, 1, None),
        (1, 0, 0, 0, 0, None),
    ]


def test_fault_distance_profile(result_of):
    fault = {
        "fault_id": 1,
        "trace": [{"lon": 0.0, "lat": 0.0}, {"lon": 16.0, "lat": 0.0}],
    }
    points = [(0.0, 4.0, 2.0), (0.05, 8.0, 4.0), (-0.25, 8.0, 3.5), (4.0, 19.0, 6.0)]
    quakes = [
        make_quake_row(str(mag), mag, latitude=lat, longitude=lon)
        for lat, lon, mag in points
    ]
    assert_same_rows(
        result_of(
            "fault_distance_profile", quake_history=quakes * 2, fault_lines=[fault]
        ),
        [
            (1, 0.0, 2, 1, 3.0, 0.5),
            (2, 0.1, 0, 0, None, 0.5),
            (3, 0.25, 1, 0, 3.5, 0.75),
            (4, 0.5, 0, 0, None, 0.75),
            (5, 1.0, 0, 0, None, 0.75),
            (6, 2.0, 0, 0, None, 0.75),
            (7, 5.0, 1, 1, 6.0, 1.0),
        ],
    )


def test_archive_file_audit(result_of):
    contents_by_path = {
        "earthquake_stream/part-1.csv": '"a,\\"b"' + "," * 15 + "\n\n" + "," * 15,
        "earthquake_stream/part-2.csv": "," * 15 + '\n"open' + "," * 15 + "\n",
        "earthquake_stream/part-3.csv.tmp": "," * 15,
        "wildfire_stream/part-1.csv": "," * 15,
        "wildfire_stream/part-2.csv": "\n",
    }
    files = [
        {"file_path": path, "file_text": text}
        for path, text in contents_by_path.items()
    ]
    assert [
        row[1:] for row in result_of("archive_file_audit", archive_files=files)
    ] == [
        ("clean", 2, 0),
        ("damaged", 1, 1),
        ("ignored", 0, 0),
        ("unreadable", 0, 1),
        ("empty", 0, 0),
    ]


def test_duplicate_catalogue_quakes(result_of):
    def make_report(quake_id, magnitude, second, longitude=180.0):
        return make_quake_row(
            quake_id,
            magnitude,
            event_time=time_after_noon(seconds=second),
            longitude=longitude,
        )

    chain = [
        make_report("a", None, 0),
        make_report("c", 4.1, 2, -179.95),
        make_report("b", 4.4, 4),
    ]
    unmatched = [
        make_report("late", 4.4, 6.001),
        make_report("far", 4.4, 4, 179.9),
        make_report("big", 4.71, 4),
    ]
    dense_cluster = [
        make_report(f"x{i:03}", 1 + i / 1000, 100 + i / 100) for i in range(300)
    ]
    rows = result_of(
        "duplicate_catalogue_quakes",
        quake_history=(chain + unmatched + dense_cluster) * 2,
    )
    assert [(row[0], *row[2:]) for row in rows[:3]] == [
        ("a", "c", 3),
        ("b", "c", 3),
        ("c", "c", 3),
    ]
    assert [row[2:] for row in rows[3:]] == [("x000", 300)] * 300
