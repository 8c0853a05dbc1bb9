"""Scalability tests for large, skewed tables: query plan shapes and hot key handling."""

import random
import re
from itertools import accumulate, count, islice

import pytest
from pyspark.sql import functions as F

from kithwork.operators import activity, audience, ranking, skew, social
from kithwork.operators.skew import join_many_to_many, skew_join, split_hot_keys
from kithwork.plans import clusters, engagement, engagement_sql, extracts, extracts_sql
from kithwork.plans import social as social_jobs
from kithwork.sources.delimited import parse_records
from kithwork.sources.inputs import read_table, read_tables
from kithwork.sources.schemas import ACCESS_LOGS, SOCIAL_TABLES
from kithwork.workspace import create_small_df
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    get_physical_plan,
    collect_rows,
    count_rows_per_partition,
    fetch_sql_rows,
)

# With this many shuffle partitions, a key with only a few rows already counts as hot.
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "4000"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_TABLE_CONF | LOW_SKEW_THRESHOLD_CONF)
    df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )
    counts_df = df.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
        for joined_df in (
            df.join(counts_df, "key", "left"),
            skew_join(df, counts_df, "key", "left"),
        )
    )
    assert "skew=true" not in get_final_plan(plain_join_df)
    assert "skew=true" in get_final_plan(skew_join_df)
    assert_rows(skew_join_df, plain_join_df)


def test_many_to_many_join_balances_hot_key_across_partitions(spark):
    non_hot_df = spark.range(1, 2000).selectExpr("id as friend", "id")
    edges_df = spark.range(1000).selectExpr("0L as friend", "id").union(non_hot_df)
    paths_df = join_many_to_many(
        edges_df.toDF("friend", "person_id"),
        edges_df.toDF("friend", "suggested_id"),
        "friend",
    )
    sizes = count_rows_per_partition(paths_df)
    assert sum(sizes) == paths_df.distinct().count() == 1_001_999
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 2.5 * sum(sizes) / len(sizes)


def test_many_to_many_join_balances_unmatched_hot_key(spark, monkeypatch):
    left_df = spark.range(6000).selectExpr("id", "if(id = 0, 1L, 0L) as key")
    right_df = spark.range(1, 2).toDF("key")
    shuffled_dfs = []
    original_repartition = type(left_df).repartition

    def repartition_spy(*args):
        shuffled_dfs.append(original_repartition(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(type(left_df), "repartition", repartition_spy)
    assert_rows(join_many_to_many(left_df, right_df, "key", slice_pairs=20), [(1, 0)])
    assert max(count_rows_per_partition(shuffled_dfs[0])) < 3 * 6000 / min(
        8, spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def expanded(monkeypatch):
    """Capture the DataFrames returned by the joins that expand nationality sets."""
    joined_dfs = []

    def join_spy(*args):
        joined_dfs.append(join_many_to_many(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(audience, "join_many_to_many", join_spy)
    return joined_dfs


def test_visitor_with_largest_fan_out_is_not_expanded(spark, make_data, expanded):
    profiles = [(0, None, f"land {i}") for i in range(281)] + [(1, None, "land 7")]
    data = make_data(
        profiles=profiles, access_logs=[(n, n % 3 // 2, n % 2000) for n in range(7000)]
    )
    result_df = engagement.top_pages_per_nationality(spark, data)
    assert_matches_sql(result_df, data, engagement_sql.TOP_PAGES_PER_NATIONALITY)
    assert expanded[0].count() == 2000


def test_second_high_fan_out_visitor_is_expanded_across_partitions(
    spark, make_data, expanded
):
    profiles = [
        (person_id, None, f"land {person_id + i}")
        for person_id in (0, 1)
        for i in range(281)
    ]
    data = make_data(
        profiles=profiles, access_logs=[(n, n % 3 // 2, n % 2000) for n in range(7000)]
    )
    result_df = engagement.top_pages_per_nationality(spark, data)
    assert_matches_sql(result_df, data, engagement_sql.TOP_PAGES_PER_NATIONALITY)
    sizes = count_rows_per_partition(expanded[0])
    assert max(sizes) < 3 * sum(sizes) / min(8, spark.sparkContext.defaultParallelism)


def test_top_pages_are_ranked_after_summing_across_nationality_sets(spark, make_data):
    profiles = [(1, None, "A"), (2, None, "A"), (2, None, "B")]
    visits = [(1, 10)] * 3 + [(1, 30)] * 2 + [(1, 40)] + [(2, 20)] * 3 + [(2, 30)] * 2
    data = make_data(
        profiles=profiles, access_logs=[(n, *visit) for n, visit in enumerate(visits)]
    )
    result_df = audience.top_pages_per_nationality(
        *read_tables(spark, data, "access_logs", "profiles"), k=1
    )
    assert_rows(result_df, [("A", 1, 30, 4), ("B", 1, 20, 3)])


@pytest.mark.parametrize(
    "report",
    ["access_counts", "unvisited_friends", "connectedness", "inactive_profiles"],
)
def test_reports_shuffle_each_join_side_once(spark, small_data, configure, report):
    configure(LARGE_TABLE_CONF)
    reports = social.standard_reports(*read_tables(spark, small_data, *SOCIAL_TABLES))
    assert get_final_plan(reports[report]).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("key", "is_split"), [("if(id % 3 = 0, 0, id)", True), ("id", False)]
)
def test_join_aggregate_reshuffles_only_when_key_is_hot(
    spark, configure, monkeypatch, key, is_split
):
    configure(LARGE_TABLE_CONF | LOW_SKEW_THRESHOLD_CONF)
    monkeypatch.setattr(skew, "_ONE_TASK_BYTES", 0)
    df = spark.range(90_000, numPartitions=6).selectExpr(
        f"{key} as key", "xxhash64(id) as value"
    )
    plan = get_final_plan(
        skew.join_aggregate(df, df.groupBy("key").count(), "key").agg(
            F.max("value"), F.sum("count")
        )
    )
    assert ("skew=true" in plan) == ("_route" in plan) == is_split


def test_aggregating_hot_visitor_separately_gives_same_result(spark, monkeypatch):
    logs_df = spark.range(60_000).selectExpr(
        "id % 40000 as access_id", "if(id % 3 = 0, 0, id % 500) as by_who"
    )
    logs_df = logs_df.withColumn("what_page", F.col("access_id") % 7)
    baseline_df = social.accesses_per_visitor(logs_df)
    monkeypatch.setattr(skew, "_ONE_TASK_BYTES", 0)
    split_df = social.accesses_per_visitor(logs_df)
    assert "Union" in get_physical_plan(split_df) and "Union" not in get_physical_plan(
        baseline_df
    )
    assert_rows(split_df, baseline_df)


def test_split_hot_keys_selects_only_high_frequency_keys(spark):
    df = spark.range(300_000).selectExpr(
        "case id % 3 when 0 then null when 1 then -1 else id % 7 end as key"
    )
    non_hot_df, hot_df = split_hot_keys(df, "key")
    assert_rows(hot_df.groupBy("key").count(), [(None, 100_000), (-1, 100_000)])
    assert non_hot_df.count() == 100_000


@pytest.mark.parametrize("hot_rows", [0, 20])
@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_hot_visitor_sessions_match_sort_based_sessionization(
    spark, request, configure, tables, hot_rows
):
    configure(MANY_PARTITIONS_CONF)
    data = request.getfixturevalue(tables)
    result_df = activity.access_sessions(
        read_table(spark, data, "access_logs"), hot_rows=hot_rows
    )
    assert_matches_sql(result_df, data, engagement_sql.ACCESS_SESSIONS)
    assert "slot" in get_physical_plan(result_df)


@pytest.mark.parametrize("hot_rows", [0, 10])
def test_hot_visitor_bags_are_concatenated_in_order(
    spark, awkward_data, configure, hot_rows
):
    configure(MANY_PARTITIONS_CONF)
    result_df = activity.recent_access_bags(
        read_table(spark, awkward_data, "access_logs"), hot_rows=hot_rows
    )
    assert_matches_sql(result_df, awkward_data, engagement_sql.RECENT_ACCESS_BAGS)
    assert "flatten" in get_physical_plan(result_df)


def test_bag_parts_are_bounded_and_concatenate_to_full_bags(
    spark, awkward_data, configure
):
    configure(LARGE_TABLE_CONF)
    bags = {}
    for row in (
        engagement.access_bag_parts(spark, awkward_data, part_rows=7)
        .orderBy("part")
        .collect()
    ):
        bag = bags.setdefault(row.by_who, [])
        assert len(bag) == 7 * row.part and row.access_count <= 7
        bag += row.accesses
    assert bags == {
        row.by_who: row.accesses
        for row in engagement.recent_access_bags(spark, awkward_data).collect()
    }


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure(LARGE_TABLE_CONF)
    df = spark.range(1000, numPartitions=3)
    totals_df = ranking.running_totals(
        df, [F.desc("id")], position=F.lit(1), so_far=F.col("id")
    )
    ids = range(999, -1, -1)
    assert_rows(totals_df, list(zip(ids, count(1), accumulate(ids))))


def test_large_groups_are_numbered_in_blocks(spark):
    rng = random.Random(1)
    groups = {
        name: sorted(rng.sample(range(-50, 500), size))
        for name, size in [("a", 200), ("b", 3), ("c", 1)]
    }
    expected = [
        (name, serial, index)
        for name, serials in groups.items()
        for index, serial in enumerate(serials)
    ]
    df = create_small_df(
        spark, [row[:2] for row in reversed(expected)], "name string, serial long"
    )
    assert_rows(
        ranking.number_within_group(df, "name", "serial", "place", block_rows=16),
        expected,
    )


def test_first_free_positions_match_linear_search(spark):
    rng = random.Random(2)
    occupied = {owner: set(rng.sample(range(1, 41), owner)) for owner in range(41)}
    free_df = ranking.first_free_positions(
        create_small_df(spark, ([owner] for owner in occupied), "owner long"),
        create_small_df(
            spark,
            ((owner, n) for owner in occupied for n in occupied[owner]),
            "owner long, position long",
        ),
        "owner",
        k=4,
    )
    assert_rows(
        free_df,
        [
            (o, n)
            for o in occupied
            for n in islice((n for n in count(1) if n not in occupied[o]), 4)
        ],
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_final_plan(
        social.inactive_profiles(
            *read_tables(spark, small_data, "profiles", "access_logs")
        )
    )
    assert "GreaterThanOrEqual(access_time,2024-02-17T00:00)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "person_id:bigint,name:string",
        "by_who:bigint,access_time:timestamp_ntz",
    }


def test_top_k_limit_is_applied_before_shuffle(spark, small_data):
    assert "TakeOrderedAndProject(limit=10" in get_final_plan(
        social_jobs.top_pages(spark, small_data)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(engagement.top_pages_per_nationality(spark, small_data)),
    )


@pytest.mark.parametrize("start", ["main", "k1000"])
def test_assign_nearest_does_not_shuffle(spark, small_data, start):
    assert "Exchange" not in get_final_plan(
        clusters.assign_nearest(spark, small_data, start)
    )


def test_filter_does_not_duplicate_centroid_search_or_parsing(spark, small_data):
    labelled_df = clusters.assign_nearest(spark, small_data, "main").filter(
        "distance > 5 and x > 7"
    )
    assert get_final_plan(labelled_df).count("array_min") == 1
    assert "GreaterThan(x,7)" in get_final_plan(labelled_df)
    parsed_df = parse_records(
        read_table(spark, small_data, "access_lines"), ACCESS_LOGS
    )
    assert get_final_plan(parsed_df.filter("malformed")).count("split(") == 1


def test_pages_by_accesses_is_globally_sorted(spark, small_data, configure):
    configure(LARGE_TABLE_CONF)
    expected = fetch_sql_rows(small_data, extracts_sql.PAGES_BY_ACCESSES)
    assert collect_rows(extracts.pages_by_accesses(spark, small_data)) == expected
