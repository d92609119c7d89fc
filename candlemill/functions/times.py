"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SECONDS_PER_WORD = 64
EXCHANGE_ZONE = "America/New_York"

# The first and last epoch millisecond of the years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def window_index(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def floor_time(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Return the start of the tumbling window containing `timestamp`."""
    return F.timestamp_seconds(window_index(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing `timestamp`."""
    date = utc_date(timestamp)
    return F.date_sub(date, F.weekday(date))


def month_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC month."""
    return F.timestamp_seconds(
        F.unix_date(F.trunc(utc_date(timestamp), "month")).cast("long") * DAY
    )


def second_bitmask(timestamp: Column | str) -> Column:
    """Return a bitmask with one bit set, at the epoch second of `timestamp` modulo 64.

    Unlike a set of timestamps, these masks can be aggregated into one integer before a shuffle.
    """
    bit_index = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_WORD)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def epoch_ms_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(*_EPOCH_MS_RANGE), millis))


def parse_strict_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def to_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def to_exchange_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in the exchange's local time."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(EXCHANGE_ZONE), to_timestamp_ntz(timestamp)
    )


def from_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")
