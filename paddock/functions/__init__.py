"""Column expressions built only from Spark's own functions, so every one of
them stays inside whole-stage code generation."""

from paddock.functions.scalar import (
    MISSING_TOKEN,
    USA_VARIANTS,
    canonicalize,
    full_name,
    lap_time_ms,
    millis_to_seconds,
    missing_to_null,
    to_bigint,
    to_date,
    to_double,
    to_int,
)

__all__ = [
    "MISSING_TOKEN",
    "USA_VARIANTS",
    "canonicalize",
    "full_name",
    "lap_time_ms",
    "millis_to_seconds",
    "missing_to_null",
    "to_bigint",
    "to_date",
    "to_double",
    "to_int",
]
