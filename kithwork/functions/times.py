"""Expressions for timezone-naive timestamps. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default inactivity cutoff: users with no access at or after this time are considered inactive.
DEFAULT_CUTOFF = datetime(2024, 2, 17)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its calendar month."""
    return F.trunc(F.to_date(timestamp_col), "month")
