"""Date and time expressions.

All of them are independent of the session time zone: calendar dates come
from the text as written, and UTC buckets are computed from epoch values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date string counts when its first ten characters are yyyy-MM-dd followed
# by nothing or a 'T'.
_CALENDAR_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)"
# The yyyy-MM-dd folder segment of an object key or a file path.
_DAY_SEGMENT = r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"
# An ISO-8601 instant: date, 'T', time, and 'Z' or a numeric offset.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(text: Column | str) -> Column:
    """The calendar date written at the start of an ISO-8601 string.

    ``2020-01-25T23:30:00-08:00`` gives 25 January whatever the offset; a
    string that does not start with a valid date gives null.  No time-zone
    conversion is made.
    """
    s = _col(text)
    return F.when(
        s.rlike(_CALENDAR_PREFIX), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    )


def utc_instant(text: Column | str) -> Column:
    """An ISO-8601 instant such as ``2020-01-12T02:33:45.123Z`` as a timestamp.

    Milliseconds are kept; a string that is not an instant (no time, or no
    zone) gives null.
    """
    s = _col(text)
    return F.when(s.rlike(_INSTANT), F.try_to_timestamp(s))


def local_hour(text: Column | str) -> Column:
    """The two digits after the 'T' of a local date-time string, as an int."""
    digits = F.regexp_extract(_col(text), r"T([0-9]{2})", 1)
    return F.when(digits != "", digits.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def fetch_date_of_key(key: Column | str) -> Column:
    """The folder day of an object key or file path: its yyyy-MM-dd segment."""
    seg = F.regexp_extract(_col(key), _DAY_SEGMENT, 2)
    return F.when(seg != "", F.try_to_date(seg, "yyyy-MM-dd"))


def day_folder(day: Column | str) -> Column:
    """A day formatted as its ``yyyy-MM-dd`` folder name."""
    return F.date_format(_col(day), "yyyy-MM-dd")
