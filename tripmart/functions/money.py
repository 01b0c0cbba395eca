"""Money and distance expressions: warehouse decimals and price rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import FACT_DECIMAL


def to_fact_decimal(x: Column) -> Column:
    """A double as decimal(10,2), rounded half up to cents.

    NaN, infinity and values of 100,000,000 or more after rounding cannot be
    held and give NULL.
    """
    return x.try_cast(FACT_DECIMAL)


def fits_fact_decimal(x: Column) -> Column:
    """True unless a non-null double cannot be held as decimal(10,2).

    Equals ``to_fact_decimal(x).isNotNull()`` for every non-null double, without the slow conversion: from
    99,999,999.995 on, cents round up to a ninth digit. NaN compares as larger than any number.
    """
    return x.isNull() | (F.abs(x) < F.lit(99_999_999.995))


def cents(x: Column) -> Column:
    """Whole cents of a decimal(10,2) value, as bigint."""
    return (x * 100).cast("bigint")


def rint_cents(x: Column) -> Column:
    """Round a double price to cents, halves to even on ``100 * x`` (0.125 -> 0.12)."""
    return F.rint(x * 100) / 100


def fare_label(x: Column) -> Column:
    """'12.34 $' for a price; NULL for NULL."""
    return F.when(x.isNotNull(), F.format_string("%.2f $", x))
