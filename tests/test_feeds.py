"""Tests for fetching and parsing the quake and fire feeds. Feed data and the API key are fake."""

import io
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from emberquake.analytics.feed_health import fire_poll_counts
from emberquake.operators.keys import first_per_key
from emberquake.sources import fire_feed, http, quake_feed
from emberquake.sources.polls import FEED_ORDER
from tests.awkward_tables import FIRE_POLLS, QUAKE_POLLS
from tests.samples import make_fire_detection, feature, make_fire_poll, make_quake_poll
from tests.support import (
    get_explain_plan,
    collect_sorted_rows,
    collect_stage_metrics,
    make_table_df,
    parse_utc,
)


def test_deduplication_keeps_first_valid_version_per_quake(spark):
    features_df = quake_feed.parse_quake_polls(
        make_table_df(spark, "quake_polls", QUAKE_POLLS[:1])
    )
    deduplicated_df = first_per_key(
        quake_feed.normalize_quakes(features_df), ["id"], FEED_ORDER
    )
    assert collect_sorted_rows(
        deduplicated_df.select("id", "seq", "magnitude", "depth", "tsunami", "time_str")
    ) == [
        ("a", 0, 3.5, 5.0, "0", "2024-01-30T12:00:00.120000+00:00"),
        ("b", 3, 5.5, None, "None", None),
        ("c", 4, None, 0.0, "None", None),
        ("f", 9, None, 5.0, "None", "2024-01-30T12:00:00+00:00"),
    ]


def test_type_mismatch_nulls_only_affected_element(spark):
    poll = make_quake_poll(
        1, 7, feature("a", (1, "far", 3), mag=1), feature("b") | {"properties": 5}
    )
    features_df = quake_feed.parse_quake_polls(
        make_table_df(spark, "quake_polls", [poll])
    )
    rejection_reason = quake_feed.feature_rejection_reason()
    assert collect_sorted_rows(
        features_df.select("seq", "id", "geometry.coordinates", rejection_reason)
    ) == [
        (0, None, None, "no_id"),
        (1, "a", [1.0, None, 3.0], None),
        (2, "b", [10.0, 20.0, 5.0], "no_properties"),
    ]


def get_deduplicated_quakes(spark, *features):
    items_df = quake_feed.check_quake_items(
        make_table_df(spark, "quake_polls", [make_quake_poll(1, *features)])
    )
    return first_per_key(quake_feed.normalize_quakes(items_df), ["id"], FEED_ORDER)


@pytest.mark.parametrize("depth", [3, "3"], ids=["at_once", "one_by_one"])
def test_string_property_with_wrong_json_type_becomes_null(spark, depth):
    mistyped_feature = feature(
        "a", (1, 2, depth), place=123, status={"a": 1}, magType=True, type="7"
    )
    result_df = get_deduplicated_quakes(spark, mistyped_feature).select(
        "place", "status", "mag_type", "event_type", "depth"
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, None, "7", 3.0 if depth == 3 else None)
    ]


def test_deduplication_skips_versions_with_non_integer_time(spark):
    versions = [
        ("1706616000000", 1.0),
        (1706616000000.5, 2.0),
        ([], 3.0),
        (1706616000000, 5.0),
    ]
    features = [feature("a", time=time, mag=magnitude) for time, magnitude in versions]
    quakes_df = get_deduplicated_quakes(spark, *features, feature("b", time=None))[
        "id", "magnitude", "time_ms"
    ]
    assert collect_sorted_rows(quakes_df) == [
        ("a", 5.0, 1706616000000),
        ("b", None, None),
    ]


def test_invalid_quake_polls_get_first_matching_rejection_reason(spark):
    checked_df = quake_feed.check_quake_polls(
        make_table_df(spark, "quake_polls", QUAKE_POLLS[2:9])
    )
    assert dict(collect_sorted_rows(checked_df.select("poll_id", "reason"))) == {
        3: "no_response",
        4: "bad_status",
        5: "empty_body",
        6: "unreadable",
        7: "unreadable",
        8: None,
        68: "unreadable",
    }


def test_fire_lines_are_parsed_with_per_poll_header(spark):
    first_header = "acq_time,acq_date,longitude,latitude,brightness"
    second_header = "acq_date,acq_time,brightness,bright_ti4\r"
    polls = [
        make_fire_poll(1, "5,2024-01-30,2.5,1.5,310", header=first_header),
        make_fire_poll(2, "2024-01-30,0130,310,\r", "", header=second_header),
    ]
    lines_df = fire_feed.parse_fire_polls(make_table_df(spark, "fire_polls", polls))
    assert collect_sorted_rows(
        lines_df["poll_id", "latitude", "longitude", "brightness", "acquired_at"]
    ) == [
        (1, 1.5, 2.5, 310.0, parse_utc("2024-01-30 00:05")),
        (2, None, None, None, parse_utc("2024-01-30 01:30")),
    ]


def test_invalid_fire_lines_are_rejected_individually(spark):
    lines_df = fire_feed.parse_fire_polls(
        make_table_df(spark, "fire_polls", FIRE_POLLS)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            fire_feed.rejected_lines(lines_df).select("seq", "reason")
        )
    ]
    assert reasons == ["bad_date", *["bad_time"] * 3, *["field_count"] * 2]


def test_detection_freshness_window_is_two_hours_inclusive(spark):
    poll = make_fire_poll(
        0, *(f"1,1,300,2024-01-30,{hhmm},n" for hhmm in (959, 1000, 2359))
    )
    lines_df = fire_feed.parse_fire_polls(make_table_df(spark, "fire_polls", [poll]))
    assert collect_sorted_rows(
        fire_feed.fresh_detections(lines_df).select("acq_time")
    ) == [("1000",), ("2359",)]


@pytest.fixture
def planned_polls(spark):
    polls_df = make_table_df(
        spark, "fire_polls", [make_fire_poll(1), make_fire_poll(2, product="missing")]
    )
    return http.fire_requests(polls_df.drop("http_status", "body"))


def test_fetch_records_failures_and_redacts_api_key(planned_polls, tmp_path):
    api_key = "made-up-key"
    snapshot_path = tmp_path / api_key / "P" / "world" / "1" / "2024-01-30"
    snapshot_path.parent.mkdir(parents=True)
    snapshot_path.write_bytes(f"é,{api_key}\r\n".encode())
    transport = http.HttpTransport(api_key, fire_url=tmp_path.as_uri())

    responses_df = http.fetch(planned_polls, transport)

    assert collect_sorted_rows(
        responses_df.select("request_path", "http_status", "body", "error")
    ) == [
        ("P/world/1/2024-01-30", 200, "é,<key>\r\n", None),
        ("missing/world/1/2024-01-30", None, None, "URLError"),
    ]
    assert api_key not in get_explain_plan(responses_df, "extended") + repr(transport)


def test_fetch_preserves_non_utf8_bytes(planned_polls):
    responses_df = http.fetch(planned_polls, lambda request: (200, b"\xff\x00"))
    assert (
        collect_sorted_rows(responses_df.select(F.col("body").cast("binary")))
        == [(b"\xff\x00",)] * 2
    )


def test_http_error_returns_status_and_redacted_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(f"No: {url}".encode())
        )

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    transport = http.HttpTransport("made-up-key", fire_url="https://example.org")
    response = transport({"hazard": "fire", "request_path": "P"})
    assert response == (429, b"No: https://example.org/<key>/P")


def collect_fire_poll_counts(spark, rows, cap):
    detections_df = fire_feed.from_stored_detections(
        make_table_df(spark, "fire_detections", rows)
    )
    return collect_sorted_rows(
        fire_poll_counts(detections_df, cap).drop(
            *fire_feed.POLLER_COLUMNS, "polled_at"
        )
    )


def test_poll_counts_do_not_shuffle_rows_of_polls_without_backlog(spark):
    rows = [
        make_fire_detection(poll_id, seq, acq_time=2300)
        for poll_id in range(400)
        for seq in range(60)
    ]
    counts = []
    shuffle_records = collect_stage_metrics(
        spark,
        lambda: counts.extend(collect_fire_poll_counts(spark, rows, 50)),
        "shuffleWriteRecords",
    )
    assert counts[:3] == [(0, 60, 60, 50, 10), (1, 60, 60, 10, 0), (2, 60, 60, 0, 0)]
    assert sum(shuffle_records) < len(rows) / 2


def test_poll_counts_handle_duplicate_rows_and_null_keys(spark):
    latitudes = [1.0, 1.0, None, float("nan"), 2.0]
    rows = [
        make_fire_detection(poll_id, seq, latitude=lat)
        for poll_id in (0, 1)
        for seq, lat in enumerate(latitudes)
    ]
    rows += [
        rows[-1],
        make_fire_detection(2, 0, acq_date=None),
        make_fire_detection(3, 0, area=None),
    ]
    expected = [(0, 5, 5, 1, 2), (1, 6, 6, 1, 1), (2, 1, 0, 0, 0), (3, 1, 1, 0, 0)]
    assert collect_fire_poll_counts(spark, rows, 1) == expected
    assert collect_fire_poll_counts(spark, [], 1) == []
