"""Column expressions shared by every job."""

from encore.functions.timeparts import (
    calendar_parts,
    event_date,
    event_time,
    event_time_utc,
    instant_to_ntz,
    start_time,
    weekday_number,
)

__all__ = [
    "calendar_parts",
    "event_date",
    "event_time",
    "event_time_utc",
    "instant_to_ntz",
    "start_time",
    "weekday_number",
]
