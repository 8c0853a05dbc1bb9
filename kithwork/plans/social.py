"""The eight standard social reports, run individually or as a restartable batch.

Reports are written as unquoted delimited text. With ``strict``, a job fails on a name that would not round-trip.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithwork.folders import Folder, register_job_settings, write_if_absent
from kithwork.functions.times import DEFAULT_CUTOFF
from kithwork.operators import social
from kithwork.operators.social import DEFAULT_NATIONALITY
from kithwork.session import run_concurrently
from kithwork.sources import schemas
from kithwork.sources.delimited import parse_records, write_delimited
from kithwork.sources.inputs import Data, resolve_input_paths, read_table, read_tables
from kithwork.workspace import resolve_output_folder, create_small_df, store

_ROW_COUNT_FILE = "_row_count"


def profiles_by_nationality(
    spark: SparkSession, data: Data, nationality: str = DEFAULT_NATIONALITY
) -> DataFrame:
    """List the name and hobby of everyone with the given nationality."""
    return social.profiles_by_nationality(
        read_table(spark, data, "profiles"), nationality
    )


def top_pages(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Find the most accessed pages, with their owners' names and nationalities."""
    return social.top_pages(*read_tables(spark, data, "access_logs", "profiles"), k)


def profiles_per_country(spark: SparkSession, data: Data) -> DataFrame:
    """Count profiles by country code."""
    return social.profiles_per_country(read_table(spark, data, "profiles"))


def connectedness(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report how often each person is listed as a friend."""
    report_df = social.connectedness(*read_tables(spark, data, "profiles", "friends"))
    return _publish_report(report_df, output, "connectedness", strict)


def access_counts(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report each visitor's total accesses, distinct accesses and distinct pages."""
    report_df = social.access_counts(
        *read_tables(spark, data, "access_logs", "profiles")
    )
    return _publish_report(report_df, output, "access_counts", strict)


def access_counts_from_files(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report access counts directly from the leading fields of raw input files; later fields may be malformed."""
    access_lines_df, profile_lines_df = read_tables(
        spark, data, "access_lines", "profile_lines"
    )
    report_df = social.access_counts(
        parse_records(
            access_lines_df, schemas.select_leading_fields(schemas.ACCESS_LOGS, 3)
        ),
        parse_records(
            profile_lines_df, schemas.select_leading_fields(schemas.PROFILES, 2)
        ),
    )
    return _publish_report(
        report_df.drop("distinct_pages"), output, "access_counts_from_files", strict
    )


def unvisited_friends(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report the people who list a friend whose page they have never accessed."""
    report_df = social.unvisited_friends(
        *read_tables(spark, data, "friends", "access_logs", "profiles")
    )
    return _publish_report(report_df, output, "unvisited_friends", strict)


def inactive_profiles(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Report the people with no accesses since the cutoff."""
    recent_accesses_df = read_table(spark, data, "access_logs", needed_from=cutoff)
    report_df = social.inactive_profiles(
        read_table(spark, data, "profiles"), recent_accesses_df, cutoff
    )
    return _publish_report(report_df, output, "inactive_profiles", strict)


def above_average_friends(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report the people who list more friends than the average per profile."""
    report_df = social.above_average_friends(
        *read_tables(spark, data, "friends", "profiles")
    )
    return _publish_report(report_df, output, "above_average_friends", strict)


def _publish_report(
    rows: DataFrame, output: str | None, job: str, strict: bool
) -> DataFrame:
    """Write a report as delimited text to a folder that must be new, and return its rows.

    If ``output`` is given, the caller wants the text files, so nothing else is written and the returned DataFrame is
    recomputed only if used. Otherwise the caller wants the DataFrame, so it is materialized.
    """
    folder = resolve_output_folder(rows.sparkSession, output, job).require_new()
    report_df = rows if output else store(rows).rows
    write_delimited(report_df, folder.path, strict)
    return report_df


def social_report_batch(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    nationality: str = DEFAULT_NATIONALITY,
    cutoff: datetime = DEFAULT_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Write all eight reports as delimited text, one folder per report, and return their row counts.

    Input schemas are validated before anything is written, and any failed report fails the job. A rerun
    with the same inputs and output skips the completed reports and writes only the remaining ones.
    """
    reports = social.standard_reports(
        *read_tables(spark, data, *schemas.SOCIAL_TABLES), nationality, cutoff
    )
    settings = {"nationality": nationality, "cutoff": cutoff} | resolve_input_paths(
        spark, data, *schemas.SOCIAL_TABLES
    )
    write_report = partial(
        _write_report_once,
        register_job_settings(
            resolve_output_folder(spark, output, "social_report_batch"), **settings
        ),
        strict,
    )
    row_counts = run_concurrently(
        spark, *(partial(write_report, *report) for report in reports.items())
    )
    return create_small_df(
        spark, zip(reports, row_counts), "report string, row_count long"
    )


def _write_report_once(folder: Folder, strict: bool, name: str, rows: DataFrame) -> int:
    def write_with_row_count(target: Folder) -> None:
        observation = Observation()
        write_delimited(
            rows.observe(observation, F.count("*").alias("rows")), target.path, strict
        )
        target.write_file(_ROW_COUNT_FILE, str(observation.get["rows"]))

    return int(
        write_if_absent(folder, name, write_with_row_count).read_file(_ROW_COUNT_FILE)
    )
