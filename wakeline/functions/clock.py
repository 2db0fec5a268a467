"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return F.expr(f"unix_seconds({end}) - unix_seconds({start})")


def period_index(ts: str, period_s: int) -> Column:
    """Return the index of the `period_s`-second period containing a timestamp, counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({ts}) / {period_s})")


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY_S).cast("int"))


def nearest_hour(ts: str) -> Column:
    """Round a timestamp to the nearest hour, with ties rounded up."""
    return F.expr(
        f"timestamp_seconds(floor((unix_seconds({ts}) + {HOUR_S // 2}) / {HOUR_S}) * {HOUR_S})"
    )
