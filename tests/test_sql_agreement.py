"""Check that every job with an exact result matches its reference SQL, without cross joins or row-at-a-time UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from kithwork.plans import (
    audits,
    audits_sql,
    clusters,
    clusters_sql,
    engagement,
    engagement_sql,
    exports,
    exports_sql,
    extracts,
    extracts_sql,
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    kmeans,
    kmeans_sql,
    social,
    social_sql,
    upkeep,
    upkeep_sql,
)
from kithwork.streaming import clusters as live_clusters
from kithwork.streaming import clusters_sql as live_clusters_sql
from kithwork.streaming import ingest as live_ingest
from kithwork.streaming import ingest_sql as live_ingest_sql
from kithwork.streaming import social as live_social
from kithwork.streaming import social_sql as live_social_sql
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    social.profiles_by_nationality: social_sql.PROFILES_BY_NATIONALITY,
    social.top_pages: social_sql.TOP_PAGES,
    social.profiles_per_country: social_sql.PROFILES_PER_COUNTRY,
    social.connectedness: social_sql.CONNECTEDNESS,
    social.access_counts: social_sql.ACCESS_COUNTS,
    social.unvisited_friends: social_sql.UNVISITED_FRIENDS,
    social.inactive_profiles: social_sql.INACTIVE_PROFILES,
    social.above_average_friends: social_sql.ABOVE_AVERAGE_FRIENDS,
    social.access_counts_from_files: social_sql.ACCESS_COUNTS_FROM_FILES,
    social.social_report_batch: social_sql.SOCIAL_REPORT_BATCH,
    engagement.person_summary: engagement_sql.PERSON_SUMMARY,
    engagement.inactivity_by_country: engagement_sql.INACTIVITY_BY_COUNTRY,
    engagement.top_hobbies_per_country: engagement_sql.TOP_HOBBIES_PER_COUNTRY,
    engagement.page_ranking: engagement_sql.PAGE_RANKING,
    engagement.page_audience: engagement_sql.PAGE_AUDIENCE,
    engagement.top_pages_per_nationality: engagement_sql.TOP_PAGES_PER_NATIONALITY,
    engagement.nationality_traffic: engagement_sql.NATIONALITY_TRAFFIC,
    engagement.friend_visit_counts: engagement_sql.FRIEND_VISIT_COUNTS,
    engagement.unvisited_by_relation: engagement_sql.UNVISITED_BY_RELATION,
    engagement.distinct_accesses: engagement_sql.DISTINCT_ACCESSES,
    engagement.monthly_activity: engagement_sql.MONTHLY_ACTIVITY,
    engagement.retention_cohorts: engagement_sql.RETENTION_COHORTS,
    engagement.access_sessions: engagement_sql.ACCESS_SESSIONS,
    engagement.recent_access_bags: engagement_sql.RECENT_ACCESS_BAGS,
    engagement.access_bag_parts: engagement_sql.ACCESS_BAG_PARTS,
    audits.audit_person_references: audits_sql.IDS_WITHOUT_PROFILE,
    audits.audit_repeated_ids: audits_sql.REPEATED_IDS,
    audits.audit_profile_lookups: audits_sql.FAILED_LOOKUPS,
    ingest.load_profiles: ingest_sql.LOAD_PROFILES,
    ingest.load_friends: ingest_sql.LOAD_FRIENDS,
    ingest.load_access_logs: ingest_sql.LOAD_ACCESS_LOGS,
    ingest.load_points: ingest_sql.LOAD_POINTS,
    ingest.load_centroid_files: ingest_sql.LOAD_CENTROID_FILES,
    ingest.merge_profiles: ingest_sql.MERGE_PROFILES,
    ingest.merge_new_accesses: ingest_sql.MERGE_NEW_ACCESSES,
    ingest.merge_new_listings: ingest_sql.MERGE_NEW_LISTINGS,
    kmeans.kmeans_step: kmeans_sql.KMEANS_STEP,
    kmeans.kmeans_single: kmeans_sql.KMEANS_SINGLE,
    kmeans.kmeans_combined_step: kmeans_sql.KMEANS_COMBINED_STEP,
    kmeans.kmeans_fixed: kmeans_sql.KMEANS_FIXED,
    kmeans.kmeans_until_converged: kmeans_sql.KMEANS_UNTIL_CONVERGED,
    kmeans.kmeans_history: kmeans_sql.KMEANS_HISTORY,
    kmeans.kmeans_from_files: kmeans_sql.KMEANS_FROM_FILES,
    kmeans.kmeans_resume: kmeans_sql.KMEANS_RESUME,
    clusters.assign_nearest: clusters_sql.ASSIGN_NEAREST,
    clusters.order_by_cluster: clusters_sql.ORDER_BY_CLUSTER,
    clusters.centroids_converged: clusters_sql.CENTROIDS_CONVERGED,
    clusters.cluster_partial_sums: clusters_sql.CLUSTER_PARTIAL_SUMS,
    clusters.cluster_quality: clusters_sql.CLUSTER_QUALITY,
    clusters.cluster_outliers: clusters_sql.CLUSTER_OUTLIERS,
    clusters.cluster_migration: clusters_sql.CLUSTER_MIGRATION,
    clusters.kmeans_choose_k: clusters_sql.KMEANS_CHOOSE_K,
    clusters.cluster_means: clusters_sql.CLUSTER_MEANS,
    graph.degree_distribution: graph_sql.DEGREE_DISTRIBUTION,
    graph.friend_reciprocity: graph_sql.FRIEND_RECIPROCITY,
    graph.mutual_friends: graph_sql.MUTUAL_FRIENDS,
    graph.friend_suggestions: graph_sql.FRIEND_SUGGESTIONS,
    graph.friend_components: graph_sql.FRIEND_COMPONENTS,
    graph.friend_influence: graph_sql.FRIEND_INFLUENCE,
    graph.degrees_of_separation: graph_sql.DEGREES_OF_SEPARATION,
    live_social.stream_access_counts: live_social_sql.ACCESS_COUNTS,
    live_social.stream_hourly_traffic: live_social_sql.HOURLY_TRAFFIC,
    live_social.stream_connectedness: live_social_sql.CONNECTEDNESS,
    live_social.stream_inactive_profiles: live_social_sql.INACTIVE_PROFILES,
    live_social.stream_unvisited_friends: live_social_sql.UNVISITED_FRIENDS,
    live_social.stream_top_pages: live_social_sql.DAILY_TOP_PAGES,
    live_ingest.stream_load_access_files: live_ingest_sql.ACCESS_FILE_MANIFEST,
    live_clusters.stream_assign_points: live_clusters_sql.CLUSTER_DRIFT,
    live_clusters.stream_kmeans_online: live_clusters_sql.ONLINE_CENTROIDS,
    exports.export_table: exports_sql.PROFILE_LINES,
    exports.export_labels: exports_sql.LABEL_LINES,
    exports.export_steps: exports_sql.STEP_LINES,
    exports.export_centroid_report: exports_sql.REPORT_LINES,
    extracts.visit_times: extracts_sql.VISIT_TIMES,
    extracts.accesses_of_type: extracts_sql.ACCESSES_OF_TYPE,
    extracts.recent_accesses: extracts_sql.RECENT_ACCESSES,
    extracts.anonymous_accesses: extracts_sql.ANONYMOUS_ACCESSES,
    extracts.sought_after_people: extracts_sql.SOUGHT_AFTER_PEOPLE,
    extracts.accessed_profiles: extracts_sql.ACCESSED_PROFILES,
    extracts.active_listers: extracts_sql.ACTIVE_LISTERS,
    extracts.profiles_with_last_access: extracts_sql.PROFILES_WITH_LAST_ACCESS,
    extracts.listings_with_visit_flag: engagement_sql.LISTINGS_WITH_VISIT_FLAG,
    extracts.unvisited_listings: extracts_sql.UNVISITED_LISTINGS,
    extracts.listed_profiles: extracts_sql.LISTED_PROFILES,
    extracts.friend_counts_with_average: extracts_sql.FRIEND_COUNTS_WITH_AVERAGE,
    extracts.page_access_counts: extracts_sql.PAGE_ACCESS_COUNTS,
    extracts.table_sizes: extracts_sql.TABLE_SIZES,
    extracts.distinct_listings: extracts_sql.DISTINCT_LISTINGS,
    extracts.visitor_ids: extracts_sql.VISITOR_IDS,
    extracts.visitor_access_counts: social_sql.VISITOR_ACCESS_COUNTS,
    extracts.point_file_means: extracts_sql.POINT_FILE_MEANS,
    extracts.pages_by_accesses: extracts_sql.PAGES_BY_ACCESSES,
    extracts.busiest_pages: extracts_sql.BUSIEST_PAGES,
    extracts.accesses_received: extracts_sql.ACCESSES_RECEIVED,
    extracts.accesses_per_opened_page: extracts_sql.ACCESSES_PER_OPENED_PAGE,
    extracts.centroid_shifts: extracts_sql.CENTROID_SHIFTS,
    extracts.delivered_grid_points: extracts_sql.DELIVERED_GRID_POINTS,
    extracts.delivered_points: extracts_sql.DELIVERED_POINTS,
    extracts.access_text_lines: extracts_sql.ACCESS_TEXT_LINES,
    engagement.engagement_funnel: engagement_sql.ENGAGEMENT_FUNNEL,
    ingest.profile_history: ingest_sql.PROFILE_HISTORY,
    upkeep.refresh_social_reports: upkeep_sql.REPORT_CHANGES,
    upkeep.archive_inactive_people: upkeep_sql.ARCHIVED_ROWS,
    upkeep.export_reload_tables: upkeep_sql.EXPORT_RECONCILIATION,
}


def check(spark, job, data):
    result_df = job(spark, data)
    assert_matches_sql(result_df, data, SQL_BY_JOB[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Submit all selected cases to a thread pool, since jobs on tables this small spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            check, spark, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(checks, job, tables):
    checks[job, tables].result()
