"""Column expressions shared by batch and streaming jobs (all JVM-side)."""

from tripmart.functions.money import (
    cents,
    fare_label,
    fits_fact_decimal,
    rint_cents,
    to_fact_decimal,
)
from tripmart.functions.temporal import (
    day_name,
    parse_clock_time,
    parse_pickup_text,
    pickup_hour,
    weekday_monday0,
)

__all__ = [
    "cents",
    "day_name",
    "fare_label",
    "fits_fact_decimal",
    "parse_clock_time",
    "parse_pickup_text",
    "pickup_hour",
    "rint_cents",
    "to_fact_decimal",
    "weekday_monday0",
]
