"""Numeric text handling for provider values."""

from __future__ import annotations

from pyspark.sql import Column

PRICE_TYPE = "decimal(18,6)"
# Wide enough to hold any volume or price text before it is narrowed.
WIDE_DECIMAL = "decimal(38,6)"


def numeric_text(c: Column) -> Column:
    """The value of numeric text as a wide decimal, null when it is not a number."""
    return c.try_cast(WIDE_DECIMAL)


def as_price(c: Column) -> Column:
    """Numeric text as a stored tick price, rounded to six places."""
    return c.try_cast(PRICE_TYPE)


def as_volume(c: Column) -> Column:
    """Numeric text as a volume, truncated toward zero ('12.9' gives 12)."""
    return c.try_cast(WIDE_DECIMAL).try_cast("bigint")


def is_integer_text(c: Column) -> Column:
    """True for text holding a whole number, such as '2175' or '-3'."""
    return c.rlike(r"^\s*[+-]?[0-9]+\s*$")
