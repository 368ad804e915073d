"""Number parsing and arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col, strip_whitespace

# A plain decimal number: optional sign, digits with an optional fraction.
# Words, 'NaN', 'Infinity', exponents and decimal commas ('4,5') do not match.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def parse_decimal(c: Column | str) -> Column:
    """Text to double when, without outer white space, it is a finite decimal
    number; otherwise null."""
    text = strip_whitespace(c)
    value = text.try_cast("double")
    finite = value.isNotNull() & ~value.isin(float("inf"), float("-inf"))
    return F.when(text.rlike(DECIMAL_NUMBER) & finite, value)


def parse_whole(c: Column | str) -> Column:
    """Text to int when, without outer white space, it is a whole number."""
    text = strip_whitespace(c)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def parse_number(c: Column | str, dtype: str = "double") -> Column:
    """Cast text to a number, null when it does not parse (never raises)."""
    return _col(c).try_cast(dtype)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(c), scale)


def line_value(price: Column | str = "price", freight: Column | str = "freight") -> Column:
    """Value of one order line: price plus freight, null if either is null."""
    return _col(price) + _col(freight)


def safe_ratio(total: Column | str, n: Column | str, default=None) -> Column:
    """Division that yields ``default`` instead of failing on a zero divisor."""
    ratio = F.try_divide(_col(total), _col(n))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))
