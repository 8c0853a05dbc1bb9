"""Predicate pushdown barriers that prevent expensive expressions from being evaluated more than once.

Spark pushes a filter below a projection by inlining the expression of every column the filter references,
once per reference. For a parser or a nearest-centroid search, that multiplies the work and can make the
generated code too large for the JVM to compile. A filter cannot be pushed below a generator that produces
its column, so the values are wrapped in a single-row generator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named columns in a barrier, for use in ``select``. Filters on other columns still reach the scan."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
