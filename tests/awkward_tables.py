"""Small synthetic test tables containing edge cases and malformed data."""

from __future__ import annotations

from math import inf, nan

from tests.samples import (
    FIRE_HEADER,
    NOON,
    time_after_noon,
    make_fire_detection,
    feature,
    make_fire_row,
    make_fire_csv_lines,
    make_fire_message,
    make_fire_poll,
    make_topic_message,
    make_quake_row,
    make_quake_message,
    make_quake_poll,
    make_quake_feature_row,
)
from tests.support import parse_utc

NOON_MS = 1_706_616_000_000
PLACES = [
    None,
    "",
    "Open ridge",
    "a,",
    "a, b,　 Westland\xa0\t",
    "x, WESTLAND",
    'the "Pit", é',
]
SPOTS = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 179.9),
    (0.0, -179.9),
    (95.0, 10.0),
    (10.0, 400.0),
]
BAD_NUMBERS = [None, nan, inf, -inf]

QUAKE_POLLS = [
    make_quake_poll(
        1,
        feature(
            "a",
            mag=3.5,
            time=NOON_MS + 120,
            tsunami=0,
            place="9 km N of Orla, Westland",
        ),
        feature("a", mag=4.1),
        feature("b", (10, 20), mag=2.0),
        feature("b", (10, 20, None), mag=5.5, time=0),
        feature("c", (0, 0, 0, 7)),
        feature("d", mag=1.0) | {"geometry": None},
        feature("e", time="soon"),
        feature(None, mag=1.0),
        None,
        feature("f", mag="strong", time=NOON_MS, place="a,"),
    ),
    make_quake_poll(
        2, feature("a", mag=6.0), feature("e", mag=3.51, time=NOON_MS), polled_at=NOON
    ),
    make_quake_poll(3, http_status=None, body=None),
    make_quake_poll(4, feature("g"), http_status=203),
    make_quake_poll(5, body=""),
    make_quake_poll(6, body='{"features": [{"id": "cut'),
    make_quake_poll(7, body="[]"),
    make_quake_poll(8, body="{}"),
    make_quake_poll(68, body='{"features": []} and more'),
    make_quake_poll(100, http_status=503),
    make_quake_poll(101, http_status=503, polled_at=time_after_noon(minutes=200)),
    make_quake_poll(200, feature("d", mag=4.0, time=NOON_MS - 18 * 3_600_000)),
]

FIRE_POLLS = [
    *(
        make_fire_poll(10 * poll_index, *make_fire_csv_lines(120))
        for poll_index in range(4)
    ),
    make_fire_poll(1, *make_fire_csv_lines(3), area="0,0,9,9"),
    make_fire_poll(
        2,
        "2024-01-30,1002,-000.00050,012.000,310.5,,0\r",
        "\r",
        "2024-01-30,1001,1,1,310.5,300,0\r",
        "2024-01-31,0005,,,hot,wide,\r",
        header="acq_date,acq_time,longitude,latitude,brightness,bright_ti4,type\r",
        product="Q",
    ),
    make_fire_poll(
        3,
        "1,1,300,2024-02-31,1130,n",
        "1,1,300,2024-01-30,2400,n",
        "1,1,300,2024-01-30,12345,n",
        "1,1,300,2024-01-30,,n",
        "1,1,300,2024-01-30",
        "1,1,300,2024-01-30,1130,n,extra",
    ),
    make_fire_poll(4, header="Request allowance used up."),
    make_fire_poll(5, header=FIRE_HEADER + "\n"),
    make_fire_poll(6, body=None),
    make_fire_poll(151, *make_fire_csv_lines(2), http_status=429),
    make_fire_poll(152, *make_fire_csv_lines(2)),
]

QUAKE_FEATURES = [
    make_quake_feature_row(
        0, 0, "a", mag=3.5, status="automatic", time_ms=str(NOON_MS)
    ),
    make_quake_feature_row(0, 1, "a", mag=3.6, status="automatic"),
    make_quake_feature_row(120, 0, "a", mag=3.5, status="automatic"),
    make_quake_feature_row(241, 0, "a", mag=4.0, status="reviewed", time_ms="0"),
    make_quake_feature_row(0, 2, "b", time_ms="soon"),
    make_quake_feature_row(120, 1, "b", mag=4.0),
    make_quake_feature_row(120, 2, "b", mag=nan),
    make_quake_feature_row(241, 1, "b", mag=None),
    make_quake_feature_row(241, 2, "b", coordinates=(1.0, 2.0)),
    make_quake_feature_row(241, 3, None),
    make_quake_feature_row(241, 4, "c") | {"properties": None},
    make_quake_feature_row(241, 5, "c") | {"geometry": None},
    make_quake_feature_row(241, 6, "same", mag=2.0, time_ms=str(NOON_MS)),
]

FIRE_DETECTIONS = [
    *(
        make_fire_detection(10 * poll_index, seq)
        for poll_index in range(4)
        for seq in range(120)
    ),
    *(
        make_fire_detection(1, seq, product="Q", bright_ti4=300.0 + seq)
        for seq in range(60)
    ),
    make_fire_detection(2, 0, area="small", latitude=None),
    make_fire_detection(2, 1, area="small", latitude=nan, bright_ti4=nan),
    make_fire_detection(2, 2, area="small", acq_time=1002, longitude=-0.0005),
    make_fire_detection(2, 3, area="small", acq_time=1001),
    make_fire_detection(2, 4, area="small", acq_time=1275),
    make_fire_detection(2, 5, area="small", acq_date="30/01/2024"),
    make_fire_detection(
        2, 6, area="small", latitude=20.0, longitude=10.0, acq_time=1300
    ),
]

MALFORMED_VALUES = [
    "",
    "test",
    "{}",
    "[]",
    "null",
    "7",
    '{"id": "cut',
    "{'id': 1}",
    '{"id": "x"} y',
]

TOPIC_MESSAGES = [
    make_quake_message(1, "a", magnitude=3.5, place=' outer, "quoted" \\ '),
    make_quake_message(
        2, "a", magnitude=3.51, time_str="2024-01-30T13:00:59.999000+01:00"
    ),
    make_topic_message("earthquakes", 3, "a", None),
    make_quake_message(4, "a", magnitude="strong", place=""),
    make_quake_message(5, "b", magnitude=nan, time_str="2024"),
    make_quake_message(5, "b", magnitude=4, latitude=None) | {"msg_partition": 1},
    make_quake_message(6, "c", magnitude="Infinity", time=NOON_MS, relay={"hops": [1]}),
    make_topic_message("earthquakes", 7, "c", None),
    make_quake_message(121, "new") | {"msg_key": None},
    *(
        make_topic_message("earthquakes", 20 + i, "b", value)
        for i, value in enumerate(MALFORMED_VALUES)
    ),
    *(
        make_fire_message(i, confidence=confidence)
        for i, confidence in enumerate(["nominal", "Nominal", "nominal ", 75, None])
    ),
    make_fire_message(10, confidence="nominal", latitude=nan, brightness=nan),
    make_fire_message(11, brightness="NaN"),
    make_fire_message(12, acq_time=2400),
    make_fire_message(13, acq_date="2024-1-3"),
    make_topic_message("Earthquakes", 1, "a", {"magnitude": 9}),
]


def _quake_line(magnitude: str, depth: str, place: str = '"Orla, Westland"') -> str:
    return f"a,{place},{magnitude},ml,{NOON_MS},{NOON.isoformat()},10,20,{depth},0,1,x,y,,,unused\n"


FIRE_LINE = '1.0,0.0,NaN,1,1,2024-01-30,2400,K, nominal,,,D,"1.0,0.0",ignored\n'

ARCHIVE_FILES = {
    "earthquake_stream/part-0.csv": _quake_line("2", "0.3") * 2
    + _quake_line("5", "2.9", '""'),
    "earthquake_stream/part-1 +%.csv": _quake_line("1", "", r'" the \"Pit\", x "')
    + "\ncut,off",
    "earthquake_stream/part-2.csv": _quake_line("NaN", "1") + "," * 15 + "\n",
    "earthquake_stream/part-3.csv": "",
    "earthquake_stream/part-4.csv.bak": _quake_line("2", "1"),
    "earthquake_stream/Part-5.csv": _quake_line("2", "1"),
    "wildfire_stream/part-0.csv": FIRE_LINE
    + FIRE_LINE.replace("-30", "-29")
    + FIRE_LINE[:-14],
    "wildfire_stream/part-1.csv": "#### ####\n",
    "../outside/part-0.csv": FIRE_LINE,
}

QUAKE_ARCHIVE = [
    *(
        make_quake_row(f"m{i}", magnitude)
        for i, magnitude in enumerate([-1, -0.5, 1, 2, 3.5, 3.51, 5, 5.1])
    ),
    *(
        make_quake_row(f"p{i}", place=place, depth=i / 10)
        for i, place in enumerate(PLACES)
    ),
    *(
        make_quake_row(f"s{i}", 4.0, latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(SPOTS)
    ),
    *(make_quake_row("n", value) for value in BAD_NUMBERS),
    *(make_quake_row("d", depth=value) for value in BAD_NUMBERS),
    *(
        make_quake_row("t", 4.0, event_time=time_after_noon(hours=hours))
        for hours in (-30, -24, -18, -11.999, 40)
    ),
    make_quake_row(
        "t", 4.5, latitude=20.5, event_time=time_after_noon(hours=-18, milliseconds=1)
    ),
    make_quake_row("a", 4.0, latitude=nan),
    make_quake_row("same"),
    make_quake_row(None, 4.0),
    make_quake_row("untimed", 4.0, event_time=None),
    {},
]

FIRE_ARCHIVE = [
    *(
        make_fire_row(20.0, 10.0, day, brightness=300.0 + day)
        for day in {*range(21, 32)} - {24, 27}
    ),
    make_fire_row(20.0, 10.0, brightness=330.0, satellite="B"),
    make_fire_row(20.0, 10.0, brightness=nan, satellite="A"),
    *(make_fire_row(lat, lon) for lat, lon in SPOTS),
    *(
        make_fire_row(1.0, 0.0, 29, acq_time=hhmm)
        for hhmm in ("1800", "1801", "5", "2400", "0005", None)
    ),
    make_fire_row(20.3, 10.0, acq_time="1200", confidence="Nominal"),
    make_fire_row(0.0, 180.0),
    make_fire_row(0.0, 179.99, 29),
    make_fire_row(nan, 1.0),
    make_fire_row(None, 1.0),
    {},
]


def _historical_quake(
    quake_id: str, magnitude: float | None, event_time: str, **columns
) -> dict:
    return make_quake_row(
        quake_id, magnitude, event_time=parse_utc(event_time), **columns
    )


QUAKE_HISTORY = [
    *[_historical_quake("main", 7.0, "2020-01-01", depth=30.0)] * 2,
    _historical_quake("twin", 7.0, "2020-01-01"),
    _historical_quake("day", 6.0, "2020-01-02"),
    _historical_quake("week", 5.0, "2020-01-08"),
    _historical_quake("late", 4.0, "2020-01-08 00:00:00.000001"),
    _historical_quake("small", 1.0, "2020-01-09", latitude=20.44),
    _historical_quake("far", 1.0, "2020-01-09", latitude=20.5),
    *(
        _historical_quake(
            f"s{i}", 6.0 - i / 4, f"2021-03-0{i + 1}", latitude=lat, longitude=lon
        )
        for i, (lat, lon) in enumerate(SPOTS)
    ),
    *(
        _historical_quake(f"p{i}", 3.5, "2023-12-31 23:59", place=place)
        for i, place in enumerate(PLACES)
    ),
    *(
        _historical_quake(f"n{i}", value, "2014-01-01", depth=value)
        for i, value in enumerate(BAD_NUMBERS)
    ),
    _historical_quake("before", 4.0, "2013-12-31", latitude=-40.0),
    _historical_quake("beyond", 4.0, "2024-01-01", latitude=24.0, longitude=15.0),
    _historical_quake("neighbour", 2.0, "2019-12-31", latitude=25.0, longitude=15.0),
]

GAZETTEER = [
    (7, 2.0, 0.0, "NN"),
    (3, 0.0, 0.0, "SS"),
    (5, 20.0, 10.0, "BB"),
    (4, 20.0, 10.0, "AA"),
    (8, 0.0, -179.5, "WW"),
    (9, 89.5, 0.0, "PP"),
]

FAULT_TRACES = [
    None,
    [],
    [(10.0, 20.0)],
    [(0.0, 20.0), None, (nan, 1.0), (30.0, 20.0), (30.0, 20.0)],
    [(170.0, -5.0), (185.0, 5.0)],
]

EDGE_CASE_TABLES = {
    "quake_polls": QUAKE_POLLS,
    "fire_polls": FIRE_POLLS,
    "quake_features": QUAKE_FEATURES,
    "fire_detections": FIRE_DETECTIONS,
    "topic_messages": TOPIC_MESSAGES,
    "archive_files": [
        {"file_path": path, "file_text": text} for path, text in ARCHIVE_FILES.items()
    ],
    "quake_archive": QUAKE_ARCHIVE,
    "fire_archive": FIRE_ARCHIVE,
    "quake_history": QUAKE_HISTORY,
    "places": [
        dict(zip(("place_id", "lat", "lon", "cc"), place)) for place in GAZETTEER
    ],
    "fault_lines": [
        {
            "fault_id": i,
            "trace": trace and [v and {"lon": v[0], "lat": v[1]} for v in trace],
        }
        for i, trace in enumerate(FAULT_TRACES)
    ],
}
