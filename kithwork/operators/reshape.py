"""Combine facts from several tables under a common key, so that one aggregation can replace several joins."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Return a generator expression that explodes each input row into ``rows``, which must have the same columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
