"""Data-quality audits of the social tables."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.operators import audits
from kithwork.sources.inputs import Data, read_tables


def audit_person_references(spark: SparkSession, data: Data) -> DataFrame:
    """Find orphan ids in listings and accesses that have no profile, and count the rows that reference them."""
    return audits.find_orphan_person_ids(
        *read_tables(spark, data, "profiles", "friends", "access_logs")
    )


def audit_repeated_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate ids in each table, distinguishing exact duplicates from conflicting records."""
    return audits.find_duplicate_ids(
        *read_tables(spark, data, "profiles", "friends", "access_logs")
    )


def audit_profile_lookups(spark: SparkSession, data: Data) -> DataFrame:
    """Find the profiles whose nationality, country code or hobby does not match the lookup tables."""
    return audits.find_failed_lookups(
        *read_tables(spark, data, "profiles", "nationalities", "hobbies")
    )
