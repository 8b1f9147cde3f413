"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from ballotspark.functions.columns import (
    code_points,
    epoch_micros,
    epoch_seconds,
    is_off_hours,
    is_uuid,
    seconds_of_day,
    seeded_uuid,
    truncate_to_hour,
    truncate_to_millisecond,
    uniform,
    uniform_int,
)

__all__ = [
    "code_points",
    "epoch_micros",
    "epoch_seconds",
    "is_off_hours",
    "is_uuid",
    "seconds_of_day",
    "seeded_uuid",
    "truncate_to_hour",
    "truncate_to_millisecond",
    "uniform",
    "uniform_int",
]
