"""Calendar expressions that never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date.

    ``to_date`` on a zoneless timestamp keeps the wall-clock day, so the month does not
    move with ``spark.sql.session.timeZone``.
    """
    return F.trunc(F.to_date(ts), "month")


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Exact seconds between two zoneless timestamps as ``decimal(20,6)``.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no daylight-saving
    adjustment; casting it to decimal yields seconds with microsecond precision.
    """
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (later - earlier).cast("decimal(20,6)")
