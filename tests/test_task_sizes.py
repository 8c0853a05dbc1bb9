"""Check that per-visitor jobs handle a larger access log with more partitions rather than larger ones."""

from datetime import datetime, timedelta

import pytest

from kithwork.operators import skew
from kithwork.plans import (
    engagement,
    engagement_sql,
    extracts,
    social,
    social_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import (
    assert_matches_sql,
    make_line_rows,
    make_friend_rows,
    count_rows_per_partition,
)

ROWS_PER_TASK = 100


@pytest.fixture
def assert_small_tasks(spark, make_data, monkeypatch):
    """Return an assertion that a job matches its SQL and bounds per-person shuffle partitions on a 24-task log."""
    monkeypatch.setattr(skew, "_ONE_TASK_BYTES", 0)
    monkeypatch.setattr(skew, "_CHAINED_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    start_time = datetime(2024, 2, 1)
    log_rows = [
        (n, n % 601, n % 7, "view", start_time + timedelta(minutes=n))
        for n in range(2400)
    ]
    data = make_data(
        access_logs=log_rows,
        profiles=[(person_id, f"person {person_id}") for person_id in range(50)],
        friends=make_friend_rows((person_id, person_id % 9) for person_id in range(50)),
        access_lines=make_line_rows(
            {"new.csv": ["header", "9000,8,8,view,2024-03-01 00:00:00"]}
        ),
    )
    df_class = type(spark.range(0))
    shuffled_dfs = []
    repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda *args: shuffled_dfs.append(repartition(*args)) or shuffled_dfs[-1],
    )

    def check_job(job, sql):
        assert_matches_sql(job(spark, data), data, sql)
        assert shuffled_dfs and all(
            max(count_rows_per_partition(df)) < 2 * ROWS_PER_TASK for df in shuffled_dfs
        )

    return check_job


def test_refresh_social_reports_has_bounded_partition_size(assert_small_tasks):
    assert_small_tasks(upkeep.refresh_social_reports, upkeep_sql.REPORT_CHANGES)


def test_access_sessions_has_bounded_partition_size(assert_small_tasks):
    assert_small_tasks(engagement.access_sessions, engagement_sql.ACCESS_SESSIONS)


def test_access_counts_has_bounded_partition_size(assert_small_tasks):
    assert_small_tasks(social.access_counts, social_sql.ACCESS_COUNTS)


def test_social_report_batch_has_bounded_partition_size(assert_small_tasks):
    assert_small_tasks(social.social_report_batch, social_sql.SOCIAL_REPORT_BATCH)


def test_visitor_access_counts_has_bounded_partition_size(assert_small_tasks):
    assert_small_tasks(extracts.visitor_access_counts, social_sql.VISITOR_ACCESS_COUNTS)
