"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from encore.functions.events import is_play
from encore.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    iso_week_year,
    week_monday,
    weekday_sunday0,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "is_play",
    "iso_week_year",
    "week_monday",
    "weekday_sunday0",
]
