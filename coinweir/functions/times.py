"""Parsers for the feeds' date and timestamp formats, and UTC calendar arithmetic.

Unparseable strings become null instead of raising an error. Results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

_COMPACT_TIMESTAMP_PATTERN = r"\A\d{8}T\d{6}\z"
_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ISO_ZONED_PATTERN = _ISO_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"
_ISO_NAIVE_PATTERN = _ISO_DATETIME_PATTERN + r"\z"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def _compact_to_iso(text: Column) -> Column:
    date_and_hour = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 5)
    )
    return F.concat(
        F.concat_ws(":", date_and_hour, text.substr(12, 2), text.substr(14, 2)),
        F.lit("Z"),
    )


def parse_time(text: Column) -> Column:
    """Read ``20250102T030405`` or ISO 8601 text, floored to the millisecond. No zone means UTC."""
    zoned_text = (
        F.when(text.rlike(_COMPACT_TIMESTAMP_PATTERN), _compact_to_iso(text))
        .when(text.rlike(_ISO_ZONED_PATTERN), text)
        .when(text.rlike(_ISO_NAIVE_PATTERN), F.concat(text, F.lit("Z")))
    )
    return floor_to_millis(zoned_text.try_cast("timestamp"))


def parse_epoch(text: Column) -> Column:
    """Parse up to ten digits as Unix epoch seconds. Longer values imply another unit and become null."""
    return F.timestamp_seconds(
        F.when(text.rlike(r"\A\d{1,10}\z"), text).try_cast("bigint")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, such as ``2024-10-02``."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def parse_spelled_date(text: Column) -> Column:
    """Parse a valid date in ``d MMM yyyy`` format, such as ``02 Oct 2024`` or ``2 Oct 2024``."""
    day, month_name, year = (F.get(F.split(text, " "), index) for index in range(3))
    month = F.array_position(F.split(F.lit(_MONTHS), " "), month_name).cast("string")
    return F.when(
        text.rlike(r"\A\d\d? \w{3} \d{4}\z"), F.concat_ws("-", year, month, day)
    ).try_cast("date")


def from_nanos(nanos: Column) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, floored to the microsecond.

    Uses integer arithmetic because a double can't represent current epoch nanoseconds exactly and
    would turn ``.002`` into ``.001999``.
    """
    truncated_micros = F.call_function("div", nanos, F.lit(1000))
    return F.timestamp_micros(truncated_micros - (nanos % 1000 < 0).cast("bigint"))


def floor_to_millis(time: Column) -> Column:
    """Floor a timestamp to the millisecond, rounding down even before the Unix epoch."""
    return F.date_trunc("millisecond", time)


def epoch_hour(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / 3600)


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_millis(F.unix_date(day).cast("bigint") * DAY_MILLIS)


def utc_day(time: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_week(time: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )


def utc_text(time: Column) -> Column:
    """Format a timestamp as ``2025-03-04 05:06:07+00:00``, with six fractional digits unless all are zero."""
    naive_utc = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("timestamp_ntz'1970-01-01'")
    )
    micros = F.pmod(F.unix_micros(time), F.lit(1_000_000))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(naive_utc.cast("string"), fraction, F.lit("+00:00"))


def as_utc(value: date | datetime) -> datetime:
    """Convert ``value`` to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)
