"""Data quality checks for the key and lookup constraints that the text feeds do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.fields import normalize_label
from kithwork.operators.people import registered_ids
from kithwork.operators.reshape import explode_rows, union_tables
from kithwork.operators.skew import skew_join


def find_orphan_person_ids(
    profiles: DataFrame, friends: DataFrame, access_logs: DataFrame
) -> DataFrame:
    """Return person ids with no profile, including nulls, as ``source`` column, ``missing_id`` and ``row_count``."""

    def unpivot_ids(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
        return df.select(
            explode_rows(
                *(
                    {"source": F.lit(f"{table_name}.{name}"), "missing_id": F.col(name)}
                    for name in columns
                )
            )
        )

    reference_counts = (
        unpivot_ids(friends, "friends", "person_id", "my_friend")
        .union(unpivot_ids(access_logs, "access_logs", "by_who", "what_page"))
        .groupBy("source", "missing_id")
        .agg(F.count("*").alias("row_count"))
    )
    profile_ids = registered_ids(profiles).toDF("missing_id")
    return reference_counts.join(profile_ids, "missing_id", "left_anti").select(
        "source", "missing_id", "row_count"
    )


def find_duplicate_ids(
    profiles: DataFrame, friends: DataFrame, access_logs: DataFrame
) -> DataFrame:
    """Return the duplicate ids in each table. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""

    def count_duplicates(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
        return (
            df.filter(F.isnotnull(id_column))
            .groupBy(df.columns)
            .count()
            .groupBy(F.col(id_column).alias("repeated_id"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1")
            .select(F.lit(table_name).alias("table_name"), "*")
        )

    return union_tables(
        count_duplicates(profiles, "profiles", "person_id"),
        count_duplicates(friends, "friends", "friend_rel"),
        count_duplicates(access_logs, "access_logs", "access_id"),
    )


def find_failed_lookups(
    profiles: DataFrame, nationalities: DataFrame, hobbies: DataFrame
) -> DataFrame:
    """Return profiles whose nationality, country code or hobby is not in the lookup tables, with a flag for each.

    Matching ignores case and surrounding spaces. Missing profile values are not flagged.
    """
    nationality = normalize_label(F.col("nationality"))
    hobby = normalize_label(F.col("hobby"))
    country_codes = nationalities.toDF("nationality", "country_code").withColumn(
        "nationality", nationality
    )
    lookups = {
        "country_listed": country_codes.select("nationality"),
        "code_listed": country_codes,
        "hobby_listed": hobbies.select(hobby.alias("hobby")),
    }
    flagged = profiles.withColumns({"nationality": nationality, "hobby": hobby})
    for flag_col, lookup_df in lookups.items():
        flagged = skew_join(
            flagged,
            lookup_df.distinct().withColumn(flag_col, F.lit(True)),
            lookup_df.columns,
            "left",
        )
    return flagged.selectExpr(
        "person_id",
        "nationality is not null and country_listed is null as unknown_nationality",
        "country_listed is not null and country_code is not null and code_listed is null as wrong_code",
        "hobby is not null and hobby_listed is null as unknown_hobby",
    ).filter("unknown_nationality or wrong_code or unknown_hobby")
