"""Boundary-value tests for the column functions."""

from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberquake.functions import numbers, text, times
from emberquake.functions.bins import EqualWidthBins, right_closed_range
from emberquake.functions.geo import grid_cell
from emberquake.hazards import is_fire_alert, is_quake_alert
from tests.support import parse_utc


@pytest.fixture
def check(spark):
    """Provide a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_expression(schema, expression, cases):
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert df.select(expression).toArrow()[0].to_pylist() == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_epoch_ms_to_iso_omits_zero_fractional_seconds(check):
    cases = [
        (1706608800120, "2024-01-30T10:00:00.120000+00:00"),
        (1706608800000, "2024-01-30T10:00:00+00:00"),
        (-1, "1969-12-31T23:59:59.999000+00:00"),
        (0, None),
        (2**62, None),
        (None, None),
    ]
    check("x LONG", times.epoch_ms_to_iso(F.col("x")), cases)


def test_parse_iso_accepts_only_complete_timestamps(check):
    cases = [
        ("2024-01-30T10:00:00.120000+00:00", parse_utc("2024-01-30 10:00:00.120")),
        ("2024-01-30T10:00:00Z", parse_utc("2024-01-30 10:00")),
        ("2024-01-30T10:00:00-02:30", parse_utc("2024-01-30 12:30")),
        *(
            (invalid, None)
            for invalid in (
                "2024",
                "2024-01-30",
                "2024-02-31T00:00:00Z",
                "now",
                "",
                None,
            )
        ),
    ]
    check("x STRING", times.parse_iso(F.col("x")), cases)


def test_parse_day_accepts_only_valid_dates(check):
    invalid_dates = (
        "2023-02-29",
        "2024-1-3",
        "30/01/2024",
        "2024-01-30 ",
        "2024-01-30\n",
        "0000-01-01",
    )
    cases = [
        ("2024-02-29", parse_utc("2024-02-29")),
        *((day, None) for day in invalid_dates),
    ]
    check("x STRING", times.parse_day(F.col("x")), cases)


def test_acquisition_time_handles_hhmm_strings_up_to_five_digits(check):
    def get_expected_time(digits):
        hours, minutes = divmod(int(digits), 100)
        if len(digits) <= 4 and hours < 24 and minutes < 60:
            return parse_utc(f"2024-01-30 {hours:02}:{minutes:02}")
        return None

    hhmm_strings = {
        f"{number:0{width}}" for number in range(2600) for width in range(1, 6)
    }
    cases = [
        ("2024-01-30", digits, get_expected_time(digits))
        for digits in sorted(hhmm_strings)
    ]
    cases += [
        ("2024-01-30", invalid, None)
        for invalid in ("12345", "-5", " 5", "5.0", "", None)
    ]
    check("acq_date STRING, acq_time STRING", times.acquisition_time(), cases)


def test_month_numbers_round_trip(check):
    first_day = times.month_start(times.month_of("x")).cast("timestamp")
    cases = [
        (parse_utc("2023-12-31 23:59:59"), parse_utc("2023-12-01")),
        (parse_utc("2014-01-01"),) * 2,
    ]
    check("x TIMESTAMP", first_day, cases)


def test_format_decimal_avoids_scientific_notation(check):
    cases = [
        (12.0, "12.0"),
        (-0.0005, "-0.0005"),
        (1.2345678901234e-9, "0.0000000012345678901234"),
        (-179.99999, "-179.99999"),
        (1e7, "10000000.0"),
        (-12345678.25, "-12345678.25"),
        (-0.0, "0.0"),
        (None, None),
    ]
    check("x DOUBLE", numbers.format_decimal(F.col("x")), cases)


def test_to_number_returns_null_for_non_numeric_strings(check):
    cases = [("012.50", 12.5), ("-.5e1", -5.0), (" 3 ", 3.0), ("-Infinity", -inf)]
    cases += [(invalid, None) for invalid in ("wide", "", "NaN", "1d", "0x1p3", None)]
    check("x STRING", numbers.to_number(F.col("x")), cases)


def test_extract_region_returns_text_after_last_comma(check):
    cases = [("a, b, c", "c"), ("a,", ""), ("a,\u3000\tNew Land\xa0", "New Land")]
    cases += [(place, "Unknown") for place in ("Open ridge", "", None)]
    check("place STRING", text.extract_region(), cases)


def test_fire_key_formats_missing_coordinates_as_nan(check):
    cases = [
        ("2024-01-30", "0130", 12.0, -0.0005, "2024-01-30_130_12.0_-0.0005"),
        ("2024-01-30", "0", None, 1.5, "2024-01-30_0_nan_1.5"),
        ("2024-01-30", "0", 1.5, nan, "2024-01-30_0_1.5_nan"),
    ]
    schema = "acq_date STRING, acq_time STRING, latitude DOUBLE, longitude DOUBLE"
    check(schema, text.fire_key(), cases)


def test_null_tsunami_flag_is_formatted_as_none_string(check):
    check("x INT", text.format_flag(F.col("x")), [(0, "0"), (1, "1"), (None, "None")])


def test_alert_rules(check):
    quake_cases = [(3.5, False), (3.51, True), (nan, False), (None, None)]
    check("magnitude DOUBLE", is_quake_alert(), quake_cases)
    fire_cases = [
        ("nominal", True),
        *((level, False) for level in ("Nominal", "nominal ", "n", "high")),
    ]
    check("confidence STRING", is_fire_alert(), fire_cases)
    check(
        "confidence STRING",
        is_fire_alert(("n", "h")),
        [("n", True), ("nominal", False)],
    )


def test_magnitude_ranges_are_right_closed(check):
    cases = [(-1.0, None), (1.0, "(-1, 1]"), (2.0, "(1, 2]"), (2.01, None), (nan, None)]
    check("x DOUBLE", right_closed_range(F.col("x"), (-1, 1, 2)), cases)


def test_grid_cell_wraps_longitude_only_when_enabled(check):
    check("longitude DOUBLE", grid_cell(5)[1], [(180.0, 36), (-0.1, -1)])
    check("longitude DOUBLE", grid_cell(5, wrap=True)[1], [(180.0, -36), (179.9, 35)])


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [
        (0.0, 100.0, EqualWidthBins(Decimal(5), 0, 19)),
        (-1.5, 687.9, EqualWidthBins(Decimal(50), -1, 13)),
        (0.0, 3.0, EqualWidthBins(Decimal("0.1"), 0, 29)),
        (10.0, 10.0, EqualWidthBins(Decimal("0.5"), 20, 20)),
        (0.0, 0.0, EqualWidthBins(Decimal("0.05"), 0, 0)),
    ],
)
def test_equal_width_bins_for_known_ranges(low, high, expected):
    assert EqualWidthBins.covering(low, high, 30) == expected


@given(st.integers(-10_000, 70_000), st.integers(1, 70_000))
def test_equal_width_bins_cover_any_range_with_bounded_bin_count(start, length):
    low = Decimal(start) / 100
    high = Decimal(start + length) / 100
    bins = EqualWidthBins.covering(float(low), float(high), 30)
    assert bins.first * bins.step <= low and high <= (bins.last + 1) * bins.step
    assert 12 <= bins.last - bins.first + 1 <= 31


def test_bins_include_their_decimal_lower_edge(check):
    bins = EqualWidthBins.covering(0.0, 3.0, 30)
    cases = [(0.3, 0.3), (0.7, 0.7), (0.29, 0.2), (3.0, 2.9)]
    check("x DOUBLE", bins.edge(bins.number(F.col("x"))), cases)
