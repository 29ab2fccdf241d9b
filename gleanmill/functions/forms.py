"""Strict string parsers. Each returns a typed value, or null if the input format is invalid.

A plain cast is too permissive for incoming data: it accepts padding, signs and exponents, and
silently drops extra decimal places.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.numbers import MONEY_TYPE

ValueParser = Callable[[Column], Column]

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def _cast_if_matching(value: Column, pattern: str, data_type: str) -> Column:
    return F.when(value.rlike(rf"\A{pattern}\z"), value.try_cast(data_type))


def text(value: Column) -> Column:
    """Return the string unchanged."""
    return value


def identifier(value: Column) -> Column:
    """Parse an id of 1 to 18 digits as a long."""
    return _cast_if_matching(value, "[0-9]{1,18}", "long")


def money(value: Column) -> Column:
    """Parse an amount with an optional minus, up to 10 integer digits and up to 2 decimals."""
    return _cast_if_matching(value, r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?", MONEY_TYPE)


def local_money(value: Column) -> Column:
    """Parse like ``money``, accepting either a point or a comma as the decimal separator."""
    return money(F.replace(value, F.lit(","), F.lit(".")))


def price_label(value: Column) -> Column:
    """Parse a display price as an unsigned ``local_money`` amount, ignoring all whitespace."""
    return F.when(
        ~value.contains("-"), local_money(F.regexp_replace(value, r"(?U)\s+", ""))
    )


def iso_timestamp(value: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to 6 fractional digits."""
    return _cast_if_matching(value, f"{_ISO_DATE}T{_ISO_TIME}", "timestamp_ntz")


def local_date(value: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format."""
    iso_date = F.regexp_replace(
        value, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    return _cast_if_matching(iso_date, _ISO_DATE, "date")
