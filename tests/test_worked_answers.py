"""Test audit, engagement and extract jobs against hand-computed results for a small social network."""

from datetime import date, datetime

import pytest

from kithwork.plans import audits, engagement, extracts
from tests.support import assert_rows, make_line_rows, write_tables

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
CUTOFF = datetime(2024, 2, 17)
MARCH = datetime(2024, 3, 1)

# Synthetic data with nulls, duplicates and ties. Ann has two nationalities, Bo has a duplicate row,
# and person 9 has no profile.
PROFILES = [
    (1, "Ann", "Peru", 51, "Go"),
    (1, "Ann", "Chile", 51, None),
    *[(2, "Bo", "Peru", None, "Polo")] * 2,
    (3, "Cy", None, 7, " GO "),
    (None, "Nobody", "Mars", 1, None),
]
FRIENDS = [
    *[(10, 1, 2, date(2024, 2, 17), "kin")] * 2,
    (11, 3, 1, None, None),
    (11, 9, 2, date(2020, 1, 1), None),
    (None, 1, None, date(2020, 1, 1), None),
]
ACCESSES = [
    *[(20, 1, 2, "comment", JANUARY)] * 2,
    (21, 1, 2, " Comment", CUTOFF),
    (22, 2, 1, "view", CUTOFF),
    (None, 1, 1, "", MARCH),
    (23, None, 1, None, MARCH),
    (24, 9, 1, "view", JANUARY),
    (25, 3, None, "view", None),
]
OTHER_TABLES = {
    "nationalities": [("peru ", 51), ("Chile", 56), ("Chile", None), (None, 1)],
    "hobbies": [("go",), ("Go",), (None,)],
    "point_lines": make_line_rows(
        {"a.txt": ["-2.5,2.5", "", "0.5,-0.5,x"], "b.txt": ["1e30,1"]}
    ),
    "centroid_lines": make_line_rows(
        {"c.txt": ["1,1", "3,4\t0,0", "1, 2\t, Old centroid: 1, 4"]}
    ),
}

EXPECTED_ROWS_BY_JOB = {
    audits.audit_person_references: [
        ("friends.person_id", 9, 1),
        ("friends.my_friend", None, 1),
        ("access_logs.by_who", None, 1),
        ("access_logs.by_who", 9, 1),
        ("access_logs.what_page", None, 1),
    ],
    audits.audit_repeated_ids: [
        ("profiles", 1, 2, 2),
        ("profiles", 2, 2, 1),
        ("friends", 10, 2, 1),
        ("friends", 11, 2, 2),
        ("access_logs", 20, 2, 1),
    ],
    audits.audit_profile_lookups: [
        (1, False, True, False),
        *[(2, False, False, True)] * 2,
        (None, True, False, False),
    ],
    engagement.page_audience: [(1, 1, 1, 1, 0, 1), (2, 0, 0, 0, 3, 0)],
    engagement.nationality_traffic: [
        ("Peru", "Peru", 5, 2, 5 / 7),
        ("Peru", "Chile", 2, 2, 2 / 7),
        ("Chile", "Peru", 4, 1, 4 / 5),
        ("Chile", "Chile", 1, 1, 1 / 5),
    ],
    engagement.top_pages_per_nationality: [
        ("Peru", 1, 2, 3),
        ("Peru", 2, 1, 2),
        ("Chile", 1, 2, 3),
        ("Chile", 2, 1, 1),
    ],
    engagement.friend_visit_counts: [
        *[(10, 1, 2, 3, 1, CUTOFF)] * 2,
        (11, 3, 1, 0, None, None),
        (11, 9, 2, 0, 0, None),
        (None, 1, None, 0, 0, None),
    ],
    engagement.monthly_activity: [
        (date(2024, 1, 1), False, "comment", 2, 1, 1),
        (date(2024, 1, 1), False, "view", 1, 1, 1),
        (date(2024, 1, 1), True, None, 3, 2, 2),
        (date(2024, 2, 1), False, "comment", 1, 1, 1),
        (date(2024, 2, 1), False, "view", 1, 1, 1),
        (date(2024, 2, 1), True, None, 2, 2, 2),
        (date(2024, 3, 1), False, None, 2, 1, 1),
        (date(2024, 3, 1), True, None, 2, 1, 1),
    ],
    engagement.retention_cohorts: [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 1, 1, 2, 0.5),
        (date(2024, 1, 1), 2, 1, 2, 0.5),
        (date(2024, 2, 1), 0, 1, 1, 1.0),
    ],
    extracts.visit_times: [(row[1], row[4]) for row in ACCESSES],
    extracts.accesses_of_type: ACCESSES[:2],
    extracts.recent_accesses: ACCESSES[2:6],
    extracts.anonymous_accesses: [ACCESSES[5]],
    extracts.visitor_ids: [(1,), (2,), (3,), (9,), (None,)],
    extracts.distinct_listings: FRIENDS[1:],
    extracts.table_sizes: [
        ("profiles", 6, 5),
        ("friends", 5, 4),
        ("access_logs", 8, 7),
    ],
    extracts.page_access_counts: [(1, 3), (2, 3), (None, 1)],
    extracts.accessed_profiles: [
        (1, "Ann", "Peru", 3),
        (1, "Ann", "Chile", 3),
        *[(2, "Bo", "Peru", 3)] * 2,
    ],
    extracts.accesses_received: [
        *[(1, "Ann", 3), (2, "Bo", 3)] * 2,
        (3, "Cy", 0),
        (None, "Nobody", 0),
    ],
    extracts.visitor_access_counts: [
        (1, 3, 2, 2),
        (2, 1, 1, 1),
        (9, 1, 1, 1),
        (3, 1, 1, 0),
    ],
    extracts.accesses_per_opened_page: [(1, 1), (2, 1), (9, 1), (3, None)],
    extracts.profiles_with_last_access: [
        *[(1, "Ann", MARCH), (2, "Bo", CUTOFF)] * 2,
        (3, "Cy", None),
        (None, "Nobody", None),
    ],
    extracts.active_listers: [(1, "Ann", 2, MARCH)] * 2,
    extracts.listed_profiles: PROFILES[:4],
    extracts.sought_after_people: [(2, 0, 3)],
    extracts.friend_counts_with_average: [(1, 2, 0), (3, 1, 0), (9, 1, 0)],
    extracts.unvisited_listings: [
        (3, 1, 11, None, None),
        (9, 2, 11, date(2020, 1, 1), None),
        (1, None, None, date(2020, 1, 1), None),
    ],
    extracts.delivered_points: [(0, -2.5, 2.5), (2, 0.5, -0.5), (3, 1e30, 1.0)],
    extracts.delivered_grid_points: [(0, -2.0, 3.0), (2, 1.0, 0.0), (3, 1e30, 1.0)],
    extracts.point_file_means: [("a.txt", -1.0, 1.0), ("b.txt", 1e30, 1.0)],
    extracts.centroid_shifts: [("c.txt", 2, 5.0), ("c.txt", 3, 2.0)],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    tables = {
        "profiles": PROFILES,
        "friends": FRIENDS,
        "access_logs": ACCESSES,
    } | OTHER_TABLES
    return write_tables(tmp_path_factory.mktemp("network"), tables)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_returns_expected_rows(spark, network, job):
    assert_rows(job(spark, network), EXPECTED_ROWS_BY_JOB[job])


def test_busiest_pages_breaks_ties_by_lowest_page_id(spark, network):
    assert_rows(extracts.busiest_pages(spark, network, k=1), [(1, 3)])


def test_funnel_stages_require_strictly_increasing_timestamps(spark, make_data):
    journeys = {
        (1, 7): [
            ("follow", 0),
            ("view", 1),
            ("like", 1),
            (" Share", 3),
            ("view", 4),
            ("follow", 5),
            ("follow", 5),
        ],
        (2, 7): [("view", 0), ("comment", 1), ("follow", 1)],
        (3, 7): [("view", 0), ("follow", 2)],
        (4, 7): [("like", 0)],
        (7, 7): [("view", 0)],
        (None, 7): [("view", 0)],
        (1, 8): [("view", 0)],
        (1, 9): [("like", 0)],
        **{
            (visitor_id, 10): [("view", 0), ("like", hour)]
            for visitor_id, hour in enumerate([1, 1, 1, 4, 9])
        },
    }
    # These timestamps span a daylight saving time transition in the test session's time zone.
    rows = [
        (None, *pair, action, datetime(2024, 3, 10, hour))
        for pair in journeys
        for action, hour in journeys[pair]
    ]
    funnel_df = engagement.engagement_funnel(
        spark, make_data(access_logs=[*rows, (1, 5, 7, "view", None)])
    )
    assert_rows(
        funnel_df, [(7, 3, 2, 1, 5400.0), (8, 1, 0, 0, None), (10, 5, 5, 0, 3600.0)]
    )
