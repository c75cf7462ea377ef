"""Column functions: hashtags, JSON decoding and time handling."""

from tagstream.functions.hashtags import TAG_PATTERN, extract_hashtags, join_hashtags
from tagstream.functions.times import (
    EVENT_TIME_FORMAT,
    EVENT_TIME_SHAPE,
    TEHRAN_OFFSET,
    parse_event_time,
    persian_date,
    persian_day,
    persian_month,
    persian_year,
    send_time_shape,
    tehran_wall_clock,
)

__all__ = [
    "TAG_PATTERN", "extract_hashtags", "join_hashtags",
    "EVENT_TIME_FORMAT", "EVENT_TIME_SHAPE", "TEHRAN_OFFSET", "parse_event_time",
    "persian_date", "persian_day", "persian_month", "persian_year",
    "send_time_shape", "tehran_wall_clock",
]
