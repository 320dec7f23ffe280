"""Date, age and duration expressions for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div

# Default reference date for age and retention calculations.
DEFAULT_AS_OF = date(2024, 1, 1)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_lit(value: date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.lit(_MICROSECOND))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), 1000)


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_lit(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to TIMESTAMP_NTZ."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(_MICROSECOND) * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_LTZ value to TIMESTAMP_NTZ in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing `timestamp`, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), bucket_size // _MICROSECOND)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date (year 1 or later), returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def age_on(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on `as_of`, or null if the birth date is null or after `as_of`.

    Month and day are compared directly, so a 29 February birthday falls on 1 March in non-leap years.
    """
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return F.when(
        birth_date <= F.lit(as_of),
        as_of.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
