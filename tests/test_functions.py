"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from couponcast.functions import days, numbers, text
from couponcast.functions.offers import parse_offer
from couponcast.sources.tables import create_small_dataframe


def evaluate(spark, data_type, values, column_fn):
    df = create_small_dataframe(spark, [(value,) for value in values], {"x": data_type})
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def check(spark, data_type, cases, column_fn):
    assert evaluate(spark, data_type, list(cases), column_fn) == list(cases.values())


def test_parses_offer_terms(spark):
    no_offer = (-1, 0, 0, 1.0)
    cases = {
        "150:20": (1, 150, 20, 1 - 20 / 150),
        " 40 : 15 ": (1, 40, 15, 0.625),
        "12:20": (1, 12, 20, 1 - 20 / 12),
        "0:5": (1, 0, 5, None),
        "0.95": (0, 0, 0, 0.95),
        " 1 ": (0, 0, 0, 1.0),
        "00": (0, 0, 0, 0.0),
        **dict.fromkeys(
            [
                None,
                "",
                "0",
                " 0 ",
                "35:",
                "1:2:3",
                "25:2.5",
                ".5",
                "NaN",
                "8:1\n",
                "８:１",
            ],
            no_offer,
        ),
    }
    check(spark, "string", cases, lambda x: F.struct(*parse_offer(x)))


def test_rounding_uses_exact_binary_value(spark):
    rates = {
        1 - reduction / threshold
        for threshold in range(1, 401)
        for reduction in range(0, 2 * threshold, 3)
    }
    decimals = {
        int_part + thousandths / 1000
        for int_part in (0, 7, 999_999_998)
        for thousandths in range(1000)
    }
    values = sorted(rates | decimals)
    assert evaluate(spark, "double", values, numbers.round_to_hundredths) == [
        round(value, 2) for value in values
    ]


def test_date_parsing_and_calendar_fields(spark):
    cases = {
        "20240524": (dt.date(2024, 5, 24), 5, 24, 0),
        "20240525": (dt.date(2024, 5, 25), 6, 25, 1),
        "20240526": (dt.date(2024, 5, 26), 7, 26, 1),
        "20240229": (dt.date(2024, 2, 29), 4, 29, 0),
        "19000101": (dt.date(1900, 1, 1), 1, 1, 0),
        **dict.fromkeys(
            [None, "0", "20230229", "20241301", "20240100", "18991231", "20240524 "],
            (None, 0, 0, 0),
        ),
    }
    field_fns = (
        lambda day: day,
        days.weekday_number,
        days.monthday_number,
        days.weekend_flag,
    )
    check(
        spark,
        "string",
        cases,
        lambda x: F.struct(*(field_fn(days.parse_day(x)) for field_fn in field_fns)),
    )


def test_labels_and_targets(spark):
    check(spark, "int", {-9: 1, 0: 1, 15: 1, 16: -1, None: 0}, days.redemption_label)
    check(
        spark,
        "int",
        {7: 1, 8: -1},
        lambda gap_days: days.redemption_label(gap_days, horizon=7),
    )
    check(spark, "int", {1: 1, 0: 0, -1: 0, None: None}, days.binary_target)


def test_dates_ignore_session_time_zone(spark, configure):
    # This time zone skipped 30 December 2011 entirely.
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    check(spark, "string", {"20111230": dt.date(2011, 12, 30)}, days.parse_day)
    cases = {
        -1: dt.date(1969, 12, 31),
        0: dt.date(1970, 1, 1),
        86_399_999_999: dt.date(1970, 1, 1),
    }
    check(
        spark, "bigint", cases, lambda micros: days.utc_day(F.timestamp_micros(micros))
    )


def test_distance_and_id_parsing(spark):
    check(
        spark,
        "string",
        {"0": 0, "010": 10, None: -1, "far": -1, "-1": -1, "9999999999": -1},
        text.distance_band,
    )
    check(
        spark, "string", {"0": "-1", None: "-1", "00": "00", "": ""}, text.distance_code
    )
    check(
        spark,
        "string",
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, " 7": None, "": None},
        text.numeric_id,
    )
    check(
        spark,
        "string",
        {"1": "1|23", None: "0|23"},
        lambda x: text.composite_key(x, F.lit("23")),
    )


def test_non_finite_values(spark):
    values = [None, math.nan, math.inf, -math.inf, 2.0]
    assert evaluate(spark, "double", values, numbers.finite_or_zero) == [0, 0, 0, 0, 2]
    assert evaluate(spark, "double", values, numbers.zero_missing_and_overflow) == [
        0,
        0,
        0,
        -math.inf,
        2,
    ]
    arrays = [[1.0, value] for value in values]
    assert evaluate(spark, "array<double>", arrays, numbers.all_finite) == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_score_scaling_clamping_and_thresholding(spark):
    check(
        spark,
        "double",
        {-2.0: 0, 0.0: 0.25, 6.0: 1},
        lambda x: numbers.min_max_scale(x, -2.0, 6.0),
    )
    check(spark, "double", {3.0: 0}, lambda x: numbers.min_max_scale(x, 3.0, 3.0))
    check(spark, "double", {-0.1: 0, 0.4: 0.4, 1.2: 1, None: None}, numbers.clamped)
    check(spark, "double", {0.49: False, 0.5: True}, numbers.predicts_positive)
