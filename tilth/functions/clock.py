"""Date and time expressions for local wall-clock timestamps.

Readings use their site's local time with no time zone. Outputs store them as ``timestamp_ntz``, so
the session time zone and its daylight saving rules never shift a reading. Intermediate steps use
integer *seconds* since 1970-01-01T00:00, because timestamp arithmetic would otherwise dominate the
cost of an hourly aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    month,
    unix_date,
    year,
)

from tilth.functions import ColumnLike, as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

# Staged timestamps must exactly match yyyy-MM-dd'T'HH:mm, and staged dates yyyy-MM-dd.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp, returning null for other formats and invalid times."""
    # The regex is slower than the cast, so on-the-hour values (nearly all rows) skip it. With the
    # separators in these positions, the cast only accepts digits between them.
    is_full_hour = (
        f"octet_length({column}) = 16 AND endswith({column}, ':00')"
        f" AND instr({column}, '-') = 5 AND instr({column}, 'T') = 11"
    )
    return expr(
        f"IF({is_full_hour} OR {column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a string column as a date, returning null for other formats and invalid dates."""
    return expr(
        f"IF({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS date), NULL)"
    )


def to_epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to seconds since 1970-01-01T00:00 local time. Earlier times are negative."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("long")


def epoch_to_timestamp(epoch_seconds: ColumnLike = "second") -> Column:
    """Convert seconds since 1970-01-01T00:00 to a timestamp."""
    return expr(_EPOCH) + as_column(epoch_seconds).cast("interval second")


def epoch_to_date(epoch_seconds: str = "second") -> Column:
    """Convert epoch seconds to a date."""
    return expr(f"date_from_unix_date(int(floor({epoch_seconds} / {SECONDS_PER_DAY})))")


def epoch_to_hour(epoch_seconds: str = "second") -> Column:
    """Extract the hour of the day (0 to 23) from epoch seconds."""
    return expr(f"int(pmod({epoch_seconds}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})")


def hour_bits(epoch_seconds: str = "second") -> Column:
    """Aggregate the hours of the day present in a group into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1), epoch_to_hour(epoch_seconds)))


def date_bucket(date: ColumnLike, bucket_days: int) -> Column:
    """Return the date's bucket index, where each bucket spans ``bucket_days`` calendar days."""
    return floor(unix_date(date) / bucket_days)


def month_index(date: ColumnLike) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def days_in_month(date: ColumnLike) -> Column:
    """Return the number of days in the calendar month containing ``date``."""
    return dayofmonth(last_day(date))
