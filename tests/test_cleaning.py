"""Tests for parsing numbers, dates and IDs. The malformed values are synthetic."""

import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.functions.dates import (
    calendar_columns,
    date_key_to_date,
    parse_dayfirst_date,
)
from tillhouse.functions.text import WHITESPACE, blank_to_null, normalise_key
from tillhouse.runtime import create_small_df

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, inputs) -> list:
    df = create_small_df(spark, [(value,) for value in inputs], "value string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def reference_parse_number(
    text: str, step: str, rounding: str, min_value: Decimal, max_value: Decimal
) -> Decimal | None:
    cleaned = re.sub("[,$%]", "", text.strip(WHITESPACE))
    if cleaned.startswith("(") and cleaned.endswith(")"):
        cleaned = "-" + cleaned[1:-1]
    cleaned = cleaned.strip(WHITESPACE)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned)
        or abs(float(cleaned)) > 1e20
    ):
        return None
    value = Decimal(cleaned if float(cleaned) else 0).quantize(Decimal(step), rounding)
    return value if min_value <= value <= max_value else None


@pytest.mark.usefixtures("either_ansi_mode")
def test_parses_valid_dates_and_returns_null_for_invalid_input(spark):
    third_of_april = [
        "03-04-2024",
        "3/4/2024",
        "03.04-2024",
        "2024/4/3",
        " 03-04-2024 10:30",
        "2024-04-03T23:59\n",
    ]
    edge_cases = {
        "04-13-2024": date(2024, 4, 13),
        "29.2.2024\xa0": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid_dates = [
        None,
        "",
        "31-02-2024",
        "29-02-2023",
        "03-04-24",
        "20210607",
        "2024-13-04",
        "2024-04",
        "1-1-0000",
    ]
    invalid_dates += [
        "1-1-12024",
        "001-1-2024",
        "3-4-2024t10",
        "3-4-2024\t10:30",
        "x\n2024-04-03",
        "--",
    ]
    assert set(
        evaluate_expression(spark, parse_dayfirst_date("value"), third_of_april)
    ) == {date(2024, 4, 3)}
    assert evaluate_expression(spark, parse_dayfirst_date("value"), edge_cases) == list(
        edge_cases.values()
    )
    assert set(
        evaluate_expression(spark, parse_dayfirst_date("value"), invalid_dates)
    ) == {None}


def test_extra_date_formats_are_used_as_fallbacks(spark):
    parsed = evaluate_expression(
        spark, parse_dayfirst_date("value", ["d-M-yy"]), ["03-04-24", "03-04-2023", "x"]
    )
    assert parsed == [date(2024, 4, 3), date(2023, 4, 3), None]


@batch_settings
@given(
    st.lists(st.dates(), min_size=20),
    st.sampled_from(["{d}/{m}/{y:04}", "{y:04}-{m:02}-{d:02} 12:00"]),
)
def test_formatted_dates_round_trip(spark, dates, date_format):
    texts = [
        date_format.format(d=value.day, m=value.month, y=value.year) for value in dates
    ]
    assert evaluate_expression(spark, parse_dayfirst_date("value"), texts) == dates


def test_calendar_attributes_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    row = (
        create_small_df(spark, [(20240303,)], "date_key int")
        .select(*calendar_columns(date_key_to_date()))
        .first()
    )
    assert tuple(row) == (
        20240303,
        date(2024, 3, 3),
        2024,
        3,
        "March",
        3,
        1,
        "Sunday",
        1,
        True,
    )


def test_blank_to_null_treats_only_spaces_as_blank(spark):
    assert evaluate_expression(
        spark, blank_to_null("value"), [None, "", "  ", "\t", " a "]
    ) == [None, None, None, "\t", " a "]


def test_normalise_key_preserves_leading_spaces_and_accents(spark):
    assert evaluate_expression(
        spark, normalise_key("value"), ["s1  ", " s1", "caf\xe9"]
    ) == ["S1", " S1", "CAF\xe9"]
