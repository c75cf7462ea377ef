"""Event time, Tehran wall-clock time and Persian calendar parts.

``sendTime`` is ISO-8601 text.  Only ``yyyy-MM-ddTHH:mm:ss`` followed by
``Z`` or a ``+HH:MM``/``-HH:MM`` offset denotes an instant; anything else
(fractional seconds, lower-case ``t``, Persian digits, impossible dates)
gives null.  The shape is checked with a regular expression first because
the timestamp parser alone is lenient about the ``T``; ``try_to_timestamp``
then rejects impossible dates without failing the task under ANSI mode.

Persian dates are taken from the feed's own ``sendTimePersian`` text, never
converted: characters 1-4, 6-7 and 9-10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: seconds precision, then Z or a +-HH:MM offset.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
# The same shape with a fraction of a second.
FRACTIONAL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+(Z|[+-]\d{2}:\d{2})$"
# Datetime pattern of the accepted shape; XXX reads 'Z' and '+03:30' alike.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
# Tehran's offset from UTC during the feed's period (no daylight saving).
TEHRAN_OFFSET = "+03:30"


def _to_instant(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT))


def parse_event_time(send_time: Column) -> Column:
    """The instant ``sendTime`` denotes, as TIMESTAMP, or null."""
    return F.when(send_time.rlike(EVENT_TIME_SHAPE), _to_instant(send_time))


def send_time_shape(send_time: Column) -> Column:
    """Classify event-time text: missing, utc, offset, fractional or other.

    A text of a known shape that names no real date or time is ``other``.
    """
    whole = F.when(send_time.rlike(EVENT_TIME_SHAPE), _to_instant(send_time))
    stripped = F.regexp_replace(send_time, r"\.\d+", "")
    fractional = F.when(send_time.rlike(FRACTIONAL_TIME_SHAPE), _to_instant(stripped))
    return (
        F.when(send_time.isNull(), F.lit("missing"))
        .when(whole.isNotNull() & send_time.endswith("Z"), F.lit("utc"))
        .when(whole.isNotNull(), F.lit("offset"))
        .when(fractional.isNotNull(), F.lit("fractional"))
        .otherwise(F.lit("other"))
    )


def tehran_wall_clock(instant: Column) -> Column:
    """An instant shown as Tehran wall-clock time (TIMESTAMP_NTZ), shifted once."""
    return F.convert_timezone(None, F.lit(TEHRAN_OFFSET), instant)


def persian_year(persian: Column) -> Column:
    """Characters 1-4 of the Persian date text: the year, unconverted."""
    return F.substring(persian, 1, 4)


def persian_month(persian: Column) -> Column:
    """Characters 6-7 of the Persian date text: the month, unconverted."""
    return F.substring(persian, 6, 2)


def persian_day(persian: Column) -> Column:
    """Characters 9-10 of the Persian date text: the day, unconverted."""
    return F.substring(persian, 9, 2)


def persian_date(persian: Column) -> Column:
    """``yyyy/MM/dd``: the first ten characters of the Persian date text."""
    return F.substring(persian, 1, 10)
