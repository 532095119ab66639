"""Post creation times and UTC day boundaries.

A post time is text like ``Mon Jan 04 15:00:00 +0000 2021``.  The weekday must be
an English abbreviation but is not checked against the date.  Anything else,
including a missing weekday, another offset or an impossible date, gives null.
The day arithmetic below is done on epoch values, so it gives UTC days whatever
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a post time: English weekday and month abbreviations, UTC offset +0000.
POST_TIME_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
)

# Pattern for the text after the weekday; Spark cannot parse a weekday field.
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

_SECONDS_PER_DAY = 86400


def parse_post_time(created_at: Column | str = "created_at") -> Column:
    """The UTC instant of a post time, or null when the text has another shape."""
    created_at = F.col(created_at) if isinstance(created_at, str) else created_at
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(POST_TIME_PATTERN))
    return F.when(created_at.rlike(POST_TIME_SHAPE), parsed)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str) -> Column:
    """00:00 UTC of a calendar day, where the bar search for that day starts."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(_SECONDS_PER_DAY))


def epoch_millis_to_ts(millis: Column | str) -> Column:
    """An epoch-milliseconds value as a UTC instant."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_millis(millis)
