"""Tests that evaluate the models on held-out data."""

import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.models import inactivity, recommendations
from kithwork.operators.models.logistic import fit_logistic
from kithwork.plans import clusters, graph, graph_sql, kmeans, models
from kithwork.plans.social_sql import CUTOFF
from kithwork.sources.inputs import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    make_friend_rows,
    collect_rows,
    fetch_sql_rows,
)

# Candidate (visitor, page) pairs, ranked by a popularity-only baseline recommender.
CANDIDATES_SQL = f"""
WITH earlier AS (
    SELECT DISTINCT by_who, what_page FROM access_logs WHERE access_time < {CUTOFF} AND by_who <> what_page
), candidates AS (
    SELECT by_who, what_page, row_number() OVER (PARTITION BY by_who ORDER BY fans DESC, what_page) AS position
    FROM (SELECT DISTINCT by_who FROM earlier)
    CROSS JOIN (SELECT what_page, count(*) AS fans FROM earlier GROUP BY 1)
    ANTI JOIN earlier USING (by_who, what_page) WHERE by_who <> what_page
)
"""


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def filter_before_cutoff(access_logs):
    return access_logs.filter(
        F.col("access_time") < timestamp_ntz_literal(DEFAULT_CUTOFF)
    )


def test_logistic_fit_recovers_known_probabilities(spark):
    train_df = spark.range(200_000).selectExpr(
        "id % 5 as level", "1 / (1 + exp(2 - id % 5)) as truth"
    )
    train_df = train_df.withColumn("hit", F.rand(1) < F.col("truth"))
    error = F.abs(fit_logistic(train_df, ["level"], "hit") - F.col("truth"))
    assert train_df.agg(F.max(error)).first()[0] < 0.01


def test_inactivity_model_matches_recency_baseline_auc_and_is_calibrated(
    spark, medium_data
):
    ground_truth_sql = f"""
        SELECT by_who AS person_id, epoch({CUTOFF} - max(access_time) FILTER (access_time < {CUTOFF})) AS silence,
               max(access_time) < {CUTOFF} AS stayed_away
        FROM access_logs SEMI JOIN profiles ON person_id = by_who
        WHERE access_time < {CUTOFF} + INTERVAL 44 DAY GROUP BY by_who HAVING silence IS NOT NULL
    """
    joined_sql = f"SELECT stayed_away, inactive, silence, probability FROM ({ground_truth_sql}) FULL JOIN result USING (person_id)"
    result = models.predict_inactivity(spark, medium_data)
    expected_labels, labels, recency_seconds, probabilities = zip(
        *fetch_sql_rows(medium_data, joined_sql, result=result)
    )
    assert labels == expected_labels
    assert (
        compute_roc_auc(labels, probabilities)
        >= compute_roc_auc(labels, recency_seconds) - 0.02
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.1)


def test_post_cutoff_accesses_do_not_leak_into_predictions(spark, small_data):
    profiles, access_logs = read_tables(spark, small_data, "profiles", "access_logs")
    full_predictions, pre_cutoff_predictions = (
        sorted(
            collect_rows(inactivity.predict_inactivity(profiles, df).drop("inactive"))
        )
        for df in (access_logs, filter_before_cutoff(access_logs).repartition(3))
    )
    assert full_predictions == pre_cutoff_predictions


def test_inactivity_is_predicted_without_training_data(spark, make_data):
    timestamps = [
        DEFAULT_CUTOFF - timedelta(seconds=1),
        DEFAULT_CUTOFF + timedelta(days=44),
        None,
    ]
    accesses = [
        (0, visitor_id, 2, "view", timestamp)
        for timestamp in timestamps
        for visitor_id in (1, None)
    ]
    data = make_data(profiles=[(1,), (1,), (None,)], access_logs=accesses)
    assert_rows(models.predict_inactivity(spark, data), [(1, True, 0.5)])


def assert_valid_recommendations(result, data):
    expected_ranks = fetch_sql_rows(
        data,
        f"{CANDIDATES_SQL} SELECT by_who, position FROM candidates WHERE position <= 10",
    )
    assert_rows(result.select("by_who", "position"), expected_ranks)
    valid_count_sql = f"{CANDIDATES_SQL} SELECT count(*) FROM candidates SEMI JOIN result USING (by_who, what_page)"
    assert fetch_sql_rows(data, valid_count_sql, result=result) == [
        (len(expected_ranks),)
    ]


def test_recommendations_outperform_popularity_baseline_on_held_out_visits(
    spark, medium_data
):
    result = models.recommend_pages(spark, medium_data)
    assert_valid_recommendations(result, medium_data)
    holdout_join = f"SEMI JOIN (FROM access_logs WHERE access_time >= {CUTOFF}) USING (by_who, what_page)"
    model_hits, baseline_hits = (
        fetch_sql_rows(
            medium_data,
            f"{CANDIDATES_SQL} SELECT count(*) FROM {table} {holdout_join} WHERE position <= 10",
            result=result,
        )
        for table in ("result", "candidates")
    )
    assert model_hits[0][0] > 1.5 * baseline_hits[0][0]


def test_recommendations_support_custom_k_and_include_friends_of_friends(
    spark, small_data
):
    result = models.recommend_pages(spark, small_data, k=25)
    friends_anti_join = "ANTI JOIN friends ON (by_who, what_page) IN ((person_id, my_friend), (my_friend, person_id))"
    checks_sql = f"""
        {CANDIDATES_SQL} SELECT
        (SELECT count(*) FROM result) = (SELECT count(*) FROM candidates WHERE position <= 25),
        (SELECT max(c.position) > 25 FROM result JOIN candidates c USING (by_who, what_page) {friends_anti_join})
    """
    assert fetch_sql_rows(small_data, checks_sql, result=result) == [(True, True)]


def test_recommendations_handle_edge_case_rows(spark, awkward_data):
    assert_valid_recommendations(
        models.recommend_pages(spark, awkward_data), awkward_data
    )


def test_visitors_with_few_unseen_pages_get_remaining_candidates(spark, make_data):
    seen_counts = {1: 100, 2: 95, 3: 60, 4: 25, 99: 92}
    visits = [
        (0, visitor, page, "view", datetime(2023, 5, 1))
        for visitor, n in seen_counts.items()
        for page in range(n)
    ]
    data = make_data(
        access_logs=visits,
        friends=[(0, 3, 70, date(2020, 1, 1)), (1, 3, 500, date(2020, 1, 1))],
    )
    assert_valid_recommendations(models.recommend_pages(spark, data), data)


def test_friend_suggestions_are_counted_and_ranked_without_shuffling_individual_paths(
    spark, make_data
):
    data = make_data(
        friends=make_friend_rows(
            (n, (n + offset) % 50) for n in range(50) for offset in (1, 2, 3, 7)
        )
    )
    result = graph.friend_suggestions(spark, data)
    plan = get_final_plan(result)
    assert not re.search(r"Exchange hashpartitioning\(.*suggested_id", plan)
    assert plan.count("Exchange hashpartitioning(person_id") == 1
    assert_matches_sql(result, data, graph_sql.FRIEND_SUGGESTIONS)


@pytest.mark.parametrize("first_id", [-20, 2**31 - 20])
def test_friend_suggestions_are_exact_with_long_adjacency_lists_and_large_ids(
    spark, make_data, monkeypatch, first_id
):
    monkeypatch.setattr("kithwork.operators.graph.suggestions._LONGEST_LIST", 8)
    rng = random.Random(3)
    person_ids = range(first_id, first_id + 60)
    edges = [
        (person, friend)
        for person in person_ids
        for friend in rng.sample(person_ids, 4 if person % 15 else 30)
    ]
    data = make_data(friends=make_friend_rows(edges))
    assert_matches_sql(
        graph.friend_suggestions(spark, data), data, graph_sql.FRIEND_SUGGESTIONS
    )


def test_unseen_pages_are_found_beyond_top_ranked_pages(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_HEAD_PAGES", 6)
    ranking_df = spark.range(1, 21).selectExpr("id as what_page", "id as rank")
    visitors_df = spark.range(2, 12).selectExpr("id as by_who", "id - 1 as seen")
    seen_df = visitors_df.selectExpr(
        "by_who", "explode(sequence(1L, seen)) as what_page"
    )
    unseen_df = recommendations._top_unseen_pages(
        visitors_df, seen_df, ranking_df, 2
    ).select("by_who", "what_page")
    assert_rows(
        unseen_df,
        [
            (visitor_id, visitor_id + offset)
            for visitor_id in range(2, 12)
            for offset in (1, 2)
        ],
    )


def test_post_cutoff_rows_do_not_leak_into_recommendations(spark, small_data):
    access_logs, friends = read_tables(spark, small_data, "access_logs", "friends")
    pre_cutoff_friends = friends.filter(
        F.col("friendship_date") < DEFAULT_CUTOFF.date()
    )
    assert_rows(
        recommendations.recommend_pages(access_logs, friends),
        recommendations.recommend_pages(
            filter_before_cutoff(access_logs), pre_cutoff_friends
        ),
    )


@pytest.mark.parametrize("tables", ["small_data", "medium_data", "awkward_data"])
def test_segments_converge_and_explain_most_of_the_variance(spark, request, tables):
    data = request.getfixturevalue(tables)
    result = models.person_segments(spark, data)
    counts_sql = """
        SELECT id, (SELECT count(*) FROM friends WHERE person_id = id),
               (SELECT count(*) FROM access_logs WHERE by_who = id)
        FROM (SELECT DISTINCT person_id AS id FROM profiles WHERE id IS NOT NULL)
    """
    assert_rows(result.select(result.columns[:3]), fetch_sql_rows(data, counts_sql))

    values = np.array(collect_rows(result.drop("person_id")), dtype=float)
    points = np.log1p(values[:, :2])
    labels = values[:, 2]
    centroids = values[:, 3:]
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    for segment_id in range(3):
        (centroid,) = np.unique(centroids[labels == segment_id], axis=0)
        assert (
            np.linalg.norm(points[labels == segment_id].mean(axis=0) - centroid) <= 0.05
        )
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    assert squared_distances.sum() <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()


def test_injected_crawler_is_flagged_and_overall_flag_rate_is_low(
    spark, medium_data, make_data
):
    crawler_id = 10**12
    crawled_pages = range(0, 2000, 3)
    data = make_data(
        access_logs=fetch_sql_rows(medium_data, "FROM access_logs")
        + [(None, crawler_id, page) for page in crawled_pages],
        friends=fetch_sql_rows(medium_data, "FROM friends")
        + [(None, crawler_id, page) for page in crawled_pages[::4]],
    )
    ranked_rows = (
        models.flag_unusual_visitors(spark, data).orderBy(F.desc("score")).collect()
    )
    assert [(len(ranked_rows),)] == fetch_sql_rows(
        data, "SELECT count(DISTINCT by_who) FROM access_logs"
    )
    assert (ranked_rows[0].by_who, ranked_rows[0].flagged) == (crawler_id, True)
    assert sum(row.flagged for row in ranked_rows) <= 0.005 * len(ranked_rows)


@pytest.mark.parametrize(
    "job",
    [
        models.person_segments,
        models.predict_inactivity,
        models.recommend_pages,
        models.flag_unusual_visitors,
        graph.friend_communities,
        clusters.kmeans_sampled,
        kmeans.kmeans_random_start,
        kmeans.kmeans_learned_start,
        kmeans.generate_points,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
