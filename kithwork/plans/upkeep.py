"""Maintenance jobs that refresh, archive and export the three social tables together."""

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithwork.folders import Folder, register_job_settings, write_if_absent
from kithwork.functions.times import DEFAULT_CUTOFF
from kithwork.operators import social
from kithwork.operators.archive import PERSON_COLUMNS, mark_archived
from kithwork.operators.people import registered_ids, count_rows_per_person
from kithwork.operators.reshape import union_tables
from kithwork.plans import ingest
from kithwork.session import run_concurrently
from kithwork.sources.delimited import is_text_serializable, write_delimited
from kithwork.sources.inputs import (
    Data,
    TextInput,
    resolve_input_paths,
    read_table,
    read_tables,
)
from kithwork.sources.schemas import SOCIAL_TABLES
from kithwork.sources.tables import ReplaceableOutput
from kithwork.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    create_small_df,
    store,
)

_MERGE_JOBS = dict(
    zip(
        SOCIAL_TABLES,
        (ingest.merge_profiles, ingest.merge_new_listings, ingest.merge_new_accesses),
    )
)
_PERSON_REPORTS = ("inactive_profiles", "unvisited_friends", "above_average_friends")
_ARCHIVED_COUNTS = ("profile_rows", "friend_rows", "access_rows")

_MIN_EXPORT_FILES = 4
_MAX_LINES_PER_FILE = 10_000_000


class ReconciliationError(RuntimeError):
    """Raised when an export's reloaded and quarantined row counts do not add up to the source row count."""


def refresh_social_reports(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    nationality: str = social.DEFAULT_NATIONALITY,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge all incoming data, rerun the eight reports, and return who entered or left each person-level report.

    The merged tables are written to ``<name>/table`` in the output folder and the reports to ``reports/<name>``.
    Changes are relative to the input tables. The merges are idempotent and the reports are replaced together, so
    the job is safe to rerun after an interruption or when new data arrives.
    """
    folder = resolve_output_folder(spark, output, "refresh_social_reports")
    register_job_settings(folder, **resolve_input_paths(spark, data, *SOCIAL_TABLES))
    run_concurrently(
        spark,
        *(
            partial(merge_job, spark, data, (folder / table).path)
            for table, merge_job in _MERGE_JOBS.items()
        ),
    )
    merged_paths = {
        table: (folder / table / ingest.TABLE).path for table in SOCIAL_TABLES
    }
    reports_before, reports_after = (
        social.standard_reports(
            *read_tables(spark, tables, *SOCIAL_TABLES), nationality, cutoff
        )
        for tables in (data, merged_paths)
    )
    materialized_reports = run_concurrently(
        spark, *(partial(store, reports_after[name]) for name in _PERSON_REPORTS)
    )
    reports_after |= {
        name: stored.rows for name, stored in zip(_PERSON_REPORTS, materialized_reports)
    }

    def write_reports(target: Folder) -> None:
        run_concurrently(
            spark,
            *(
                partial(write_delimited, df, (target / name).path)
                for name, df in reports_after.items()
            ),
        )

    ReplaceableOutput(folder / "reports").publish(write_reports)
    membership_dfs = (
        reports[name].select(
            F.lit(name).alias("report"),
            "person_id",
            F.lit(reports is reports_after).alias("is_after"),
        )
        for reports in (reports_before, reports_after)
        for name in _PERSON_REPORTS
    )
    change_type = F.when(F.bool_and("is_after"), "entered").when(
        ~F.bool_or("is_after"), "left"
    )
    return (
        union_tables(*membership_dfs)
        .groupBy("report", "person_id")
        .agg(change_type.alias("change"))
        .dropna()
    )


def archive_inactive_people(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Split the social tables into live and archived rows, and return the archived row counts per inactive person.

    A row is archived if it references someone who has a profile but no accesses since the cutoff. ``tables/live`` and
    ``tables/archive`` are published together once all writes finish. Either can be used as a job's ``--data``.
    """
    folder = resolve_output_folder(spark, output, "archive_inactive_people")
    (folder / "tables").require_new()
    tables = dict(zip(SOCIAL_TABLES, read_tables(spark, data, *SOCIAL_TABLES)))
    with create_scratch_folder(spark) as scratch:
        inactive_profiles_df = social.inactive_profiles(
            tables["profiles"], tables["access_logs"], cutoff
        )
        inactive_ids_df = store(registered_ids(inactive_profiles_df), scratch).rows
        marked_dfs = (
            mark_archived(df, PERSON_COLUMNS[name], inactive_ids_df)
            for name, df in tables.items()
        )
        materialized_dfs = [
            stored.rows
            for stored in run_concurrently(
                spark, *(partial(store, df, scratch) for df in marked_dfs)
            )
        ]
        archived_id_dfs = (
            df.select("archived_under").dropna() for df in materialized_dfs
        )
        counts_df = store(
            count_rows_per_person(
                inactive_ids_df, **dict(zip(_ARCHIVED_COUNTS, archived_id_dfs))
            )
        ).rows
        write_if_absent(
            folder, "tables", partial(_write_active_and_archived, materialized_dfs)
        )
    return counts_df


def _write_active_and_archived(marked: list[DataFrame], target: Folder) -> None:
    def write_subset(table: str, rows: DataFrame, subset: str) -> None:
        subset_df = rows.filter(F.isnull("archived_under") == (subset == "live"))
        subset_df.drop("archived_under").write.parquet(
            f"{target.path}/{subset}/{table}.parquet"
        )

    write_tasks = (
        partial(write_subset, *name_and_df, subset)
        for name_and_df in zip(SOCIAL_TABLES, marked)
        for subset in ("live", "archive")
    )
    run_concurrently(target.spark, *write_tasks)


def export_reload_tables(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Export the social tables as headerless text, reload them, and return row counts and per-column statistics.

    The output folder must be new, and can be used as a job's ``--data`` afterwards. Rows that cannot be serialized as
    unquoted text are written to ``quarantine/<table>`` as Parquet. The job fails if the quarantined and reloaded row
    counts do not add up to the source row count.
    """
    folder = resolve_output_folder(spark, output, "export_reload_tables").require_new()
    export_tasks = [
        partial(_export_and_reconcile, read_table(spark, data, table), table, folder)
        for table in SOCIAL_TABLES
    ]
    counts_schema = "source_rows long, quarantined_rows long, reloaded_rows long, null_values long, distinct_values long"
    rows = [
        row
        for table_stats in run_concurrently(spark, *export_tasks)
        for row in table_stats
    ]
    return create_small_df(
        spark, rows, f"table_name string, column_name string, {counts_schema}"
    )


def _export_and_reconcile(rows: DataFrame, table: str, folder: Folder) -> list[tuple]:
    path = (folder / f"{table}.csv").path
    is_serializable = is_text_serializable(rows.schema)
    source_count = rows.count()
    lines_per_file = min(
        math.ceil(source_count / _MIN_EXPORT_FILES), _MAX_LINES_PER_FILE
    )
    write_delimited(rows.filter(is_serializable), path, lines_per_file=lines_per_file)
    observation = Observation()
    quarantine_folder = folder / ingest.QUARANTINE / table
    rows.filter(~is_serializable).observe(
        observation, F.count("*").alias("rows")
    ).write.parquet(quarantine_folder.path)
    quarantined_count = observation.get["rows"]

    stat_exprs = (
        F.struct(F.count_if(F.isnull(name)), F.count_distinct(name))
        for name in rows.columns
    )
    reloaded_df = read_table(
        folder.spark, {table: TextInput(path, header=False)}, table
    )
    reloaded_count, *column_stats = reloaded_df.agg(F.count("*"), *stat_exprs).first()
    if reloaded_count + quarantined_count != source_count:
        raise ReconciliationError(
            f"{table} has {source_count} rows, but {reloaded_count} came back, with {quarantined_count} set aside"
        )
    return [
        (table, name, source_count, quarantined_count, reloaded_count, *stats)
        for name, stats in zip(rows.columns, column_stats)
    ]
