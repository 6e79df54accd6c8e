"""Event-time parsing and time bucketing as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log times are written day:month:year hour:minute:second, with one- or
# two-digit day, month, hour, minute and second, a four-digit year and an
# optional fraction of one to six digits.
LOG_TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}):(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?$"

MICROS_PER_DAY = 86_400_000_000


def parse_log_time(text: Column) -> Column:
    """Parse log time text into a UTC TIMESTAMP, or null when it is not a valid time.

    The text must match the layout exactly (no surrounding spaces); the date
    must exist, hours run 0-23 and minutes and seconds 0-59.  The text is
    put in the order that a cast reads, in UTC, so the result does not depend
    on the session time zone.
    """
    in_order = F.regexp_replace(text, LOG_TIME_PATTERN, "$3-$2-$1 $4:$5:$6$7Z")
    return F.when(text.rlike(LOG_TIME_PATTERN), in_order.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
