"""Column expressions for dates and timestamps without a time zone (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert such timestamps through the session time zone, which
shifts times that fall in a daylight-saving gap. These expressions extract the fields instead.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    datediff,
    floor,
    least,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    pmod,
    rpad,
    second,
    split_part,
    substring_index,
    to_date,
    year,
)

from workferry.functions.columns import ColumnOrName, column

_IMPORT_DATE_FORMAT = "MM/dd/yyyy"
_EPOCH = "1970-01-01"
_REFERENCE_MONDAY = datetime.date(2001, 1, 1)


def format_date(time: ColumnOrName) -> Column:
    """Format the date as MM/DD/YYYY."""
    return date_format(column(time).cast("date"), _IMPORT_DATE_FORMAT)


def format_timestamp(time: ColumnOrName, hour24: bool = False) -> Column:
    """Format a timestamp as MM/DD/YYYY hh:mm:ss.

    Defaults to a 12-hour clock because importers expect hours 01 to 12 without AM or PM.
    """
    time = column(time)
    hour = F.hour(time) if hour24 else (F.hour(time) + 11) % 12 + 1
    time_parts = [
        lpad(part.cast("string"), 2, "0") for part in (hour, minute(time), second(time))
    ]
    return concat(format_date(time), lit(" "), concat_ws(":", *time_parts))


def parse_date(text: ColumnOrName) -> Column:
    """Parse the date from a string produced by :func:`format_date` or :func:`format_timestamp`."""
    return to_date(substring_index(column(text), " ", 1), _IMPORT_DATE_FORMAT)


def format_month(time: ColumnOrName) -> Column:
    """Format the month as YYYY-MM."""
    return date_format(column(time).cast("date"), "yyyy-MM")


def microsecond_text(time: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS.ffffff, always with six fractional digits."""
    text = column(time).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))


def whole_seconds(time: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to whole seconds."""
    extractors = (year, month, F.day, F.hour, minute, second)
    return make_timestamp_ntz(*(extract(column(time)) for extract in extractors))


def to_microseconds(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01, with no time zone shift."""
    seconds = (column(time) - lit(_EPOCH).cast("timestamp_ntz")).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def from_microseconds(microseconds: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_microseconds`."""
    elapsed = microseconds * lit(datetime.timedelta(microseconds=1))
    return lit(_EPOCH).cast("timestamp_ntz") + elapsed


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays from ``start`` (inclusive) to ``end`` (exclusive) in constant time."""

    def count_weekdays_before(day: ColumnOrName) -> Column:
        days = datediff(column(day), lit(_REFERENCE_MONDAY))
        return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))

    return count_weekdays_before(end) - count_weekdays_before(start)
