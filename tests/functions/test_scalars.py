from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleanmill.functions import forms, numbers, text, times
from tests.support import parse_time


def test_identifier(check):
    invalid = [None, "", "-1", "+1", " 1", "1\n", "1.0", "1e3", "9" * 19, "١٢"]
    check(forms.identifier, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid))


def test_money(check):
    valid = {
        "5": Decimal(5),
        "-0.5": Decimal("-0.5"),
        "9999999999.99": Decimal("9999999999.99"),
    }
    invalid = ["1.005", "1.", ".5", "1,5", "+1", "1e2", "10000000000", "NaN", "1 "]
    check(forms.money, valid | dict.fromkeys(invalid))


def test_local_money_and_price_labels(check):
    check(
        forms.local_money,
        {"-1,5": Decimal("-1.5"), "1.5": Decimal("1.5"), "1,000.50": None},
    )
    check(
        forms.price_label, {"1\xa0234, 5 ": Decimal("1234.5"), "-0": None, "ask": None}
    )


def test_iso_timestamp_rejects_invalid_values(check):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01T00:00:00.1": datetime(2024, 1, 1, 0, 0, 0, 100000),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00Z",
        "0000-01-01T00:00:00",
    ]
    check(forms.iso_timestamp, valid | dict.fromkeys(invalid))


def test_local_date_parses_iso_and_dotted_formats(check):
    valid = {"2024-02-29": date(2024, 2, 29), "01.02.2023": date(2023, 2, 1)}
    invalid = ["31.04.2023", "2023-1-1", "1.2.2023", "2023", "2023-01-01T00"]
    check(forms.local_date, valid | dict.fromkeys(invalid))


def test_money_from_doubles(evaluate):
    values = [1.005, -2.675, 1e10, float("nan"), float("-inf"), None]
    expected = [Decimal("1.01"), Decimal("-2.68"), None, None, None, None]
    assert evaluate(numbers.to_money, values, "double") == expected
    assert evaluate(numbers.finite, values, "double") == [
        1.005,
        -2.675,
        1e10,
        None,
        None,
        None,
    ]


def test_money_from_doubles_matches_decimal_cast(spark):
    unscaled = F.xxhash64("id") % F.pow(10, F.col("id") % 15).cast("long")
    value = unscaled / F.pow(10, F.col("id") % 4)
    for precision in (4, 12):
        matches_cast = numbers.to_money(value, precision).eqNullSafe(
            value.try_cast(f"decimal({precision},2)")
        )
        assert spark.range(300_000).filter(~matches_cast).isEmpty()


def test_text_cleaning(check):
    check(
        lambda v: text.trim_to_null(v, ["N/A"]),
        {" a b ": "a b", " n/a": None, " ": None, "\t": "\t"},
    )
    check(text.strip_space, {"\xa0\n a  b  ": "a  b", " \t": "", "a ": "a"})
    check(text.squeeze_space, {"\xa0a\tb \n c ": "a b c", "a​b": "a​b"})


def test_contact_keys(check):
    # The email addresses and phone numbers are synthetic.
    check(text.email_key, {" Ab@X.Example ": "ab@x.example", "n/a": None, None: None})
    check(
        text.phone_key, {"+999 (00) 1-2": "9990012", "999-001": None, "٩٩٩٠٠١٢": None}
    )
    check(text.name_words, {"Zól, T. 🌿": ["zol", "t"], "": []})


@pytest.mark.usefixtures("new_york_session")
def test_time_arithmetic_ignores_session_time_zone(evaluate):
    hour = timedelta(hours=1)
    epoch = datetime(1970, 1, 1)
    values = [
        parse_time("02:30:00.000001"),
        parse_time("2024-11-03 01:59:59.999999"),
        parse_time("1969-12-31 23:59:59.5"),
        parse_time("9999-12-31 23:00"),
    ]

    def apply(function):
        return evaluate(function, values, "timestamp_ntz")

    assert apply(times.epoch_micros) == [
        times.duration_to_micros(value - epoch) for value in values
    ]
    assert (
        apply(lambda v: times.to_ntz(F.timestamp_micros(times.epoch_micros(v))))
        == values
    )
    assert apply(lambda v: times.period_start(times.period_number(v, hour), hour)) == [
        value.replace(minute=0, second=0, microsecond=0) for value in values
    ]
    assert apply(times.month_label) == ["2024-03", "2024-11", "1969-12", "9999-12"]
    assert apply(times.week_start)[0] == date(2024, 3, 4)


def test_period_number_rejects_fractional_seconds():
    with pytest.raises(ValueError):
        times.period_number("ts", timedelta(milliseconds=1500))
