"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size sketches instead of rows."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.operators.people import count_rows_per_person
from kithwork.operators.social import busiest_pages
from kithwork.workspace import create_small_df, store

PERCENTILES = (25, 50, 75, 90, 99)

# Log2 of each sketch's size, with the resulting standard error of a distinct count.
_HLL_BITS = 14  # 0.8%
_THETA_BITS = 16  # 0.4%
_QUANTILE_ACCURACY = 10_000


def _merge_salt() -> Column:
    """Return a salt that spreads partial sketches over buckets, so that no single task has to merge them all."""
    return (F.spark_partition_id() % 256).alias("lane")


def _filter_valid_accesses(access_logs: DataFrame) -> DataFrame:
    return access_logs.filter("access_id is not null and what_page is not null")


def page_reach(access_logs: DataFrame) -> DataFrame:
    """Return each page's exact count of ``accesses`` and approximate count of distinct ``visitors``."""
    approx_visitors = F.hll_sketch_estimate(F.hll_sketch_agg("by_who", _HLL_BITS))
    return (
        access_logs.filter(F.isnotnull("what_page"))
        .groupBy("what_page")
        .agg(F.count("*").alias("accesses"), approx_visitors.alias("visitors"))
    )


def frequent_pages(access_logs: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every page with at least ``share`` of the accesses, and none with less than half of that, in one pass.

    The frequent-items sketch is sized to keep each count's error below a quarter of ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    max_tracked = math.ceil(32 / share)
    max_results = math.ceil(2 / share)
    partial_sketches = (
        _filter_valid_accesses(access_logs)
        .select("what_page", _merge_salt())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(what_page, {max_tracked}) as sketch"),
            F.count("*").alias("accesses"),
        )
    )
    return (
        # Spark cannot combine zero sketches; grouping by a constant yields no group for an empty log.
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
            F.sum("accesses").alias("accesses"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) as (what_page, access_count)",
            "accesses",
        )
        .filter(F.col("access_count") >= 0.75 * share * F.col("accesses"))
        .drop("accesses")
    )


def activity_quantiles(
    profiles: DataFrame, friends: DataFrame, access_logs: DataFrame
) -> DataFrame:
    """Estimate percentiles of the listings and accesses that registered people make and receive."""
    measures = {
        "friends_listed": friends.select("person_id"),
        "listed_by": friends.select("my_friend"),
        "accesses_made": access_logs.select("by_who"),
        "accesses_received": access_logs.select("what_page"),
    }
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        count_rows_per_person(profiles, **measures)
        .agg(
            *(
                F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
                for name in measures
            )
        )
        .unpivot([], list(measures), "measure", "estimates")
        .select("measure", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            "measure",
            F.lit(list(PERCENTILES))[F.col("place")].alias("percent"),
            "estimate",
        )
    )


def rolling_active_people(
    access_logs: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct visitors in each trailing window, for every day with an access.

    The log is aggregated to one sketch per day, so only the sketches are replicated across the windows.
    """
    daily_sketches = (
        access_logs.filter("by_who is not null and access_time is not null")
        .groupBy(F.to_date("access_time").alias("day"))
        .agg(F.hll_sketch_agg("by_who", _HLL_BITS).alias("visitors"))
    )

    def estimate_active(days: int) -> Column:
        sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors")))
        return F.hll_sketch_estimate(sketch).alias(f"active_{days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("access_day"))
        .agg(F.min("age").alias("age"), *map(estimate_active, window_days))
        .filter("age = 0")
        .drop("age")
    )


def audience_overlap(access_logs: DataFrame, k: int = 10) -> DataFrame:
    """Estimate the size of the visitor intersection and union for each pair of the ``k`` most accessed pages."""
    if not 2 <= k <= 100:
        raise ValueError("k must be between 2 and 100")
    accesses = _filter_valid_accesses(access_logs)
    page_ids = sorted(row.what_page for row in busiest_pages(accesses, k).collect())
    visitor_sketches = (
        accesses.filter(F.col("what_page").isin(page_ids))
        .select("what_page", "by_who", _merge_salt())
        .groupBy("what_page", "lane")
        .agg(F.theta_sketch_agg("by_who", _THETA_BITS).alias("sketch"))
        .groupBy("what_page")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )
    visitor_sketches = store(visitor_sketches).rows
    pairs = create_small_df(
        access_logs.sparkSession, combinations(page_ids, 2), "page_a long, page_b long"
    )
    return (
        pairs.join(visitor_sketches.toDF("page_a", "a"), "page_a")
        .join(visitor_sketches.toDF("page_b", "b"), "page_b")
        .select(
            "page_a",
            "page_b",
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias(
                "shared_visitors"
            ),
            F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_BITS)).alias(
                "all_visitors"
            ),
        )
    )
