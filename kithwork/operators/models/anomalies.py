"""Anomaly detection for bots and other automated visitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.operators.reshape import union_tables, sum_or_zero
from kithwork.workspace import store

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_UPPER_DECILE_Z_SCORE = 1.2816
# Lower bound on the log-scale standard deviation, so that a near-constant feature cannot inflate the score.
_MIN_SPREAD = 0.5


def unusual_visitors(
    access_logs: DataFrame, friends: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return each visitor's counts, anomaly ``score``, most anomalous feature (``reason``) and ``flagged`` status.

    Each feature is standardized using its median and 90th percentile, which are robust to a few automated
    accounts. The score is the root mean square of the z-scores, clipped below at zero, so a person who is
    merely very active scores lower than a crawler, which is an outlier on every feature.
    """
    visitors = store(_counts(access_logs, friends)).rows
    features = _anomaly_features()
    feature_quantiles = visitors.agg(
        *(F.percentile_approx(feature, [0.5, 0.9]) for feature in features.values())
    ).first()

    def clipped_z_score(feature: Column, quantiles: list[float] | None) -> Column:
        median, p90 = quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / _UPPER_DECILE_Z_SCORE, _MIN_SPREAD)
        return F.greatest((feature - median) / stddev, F.lit(0.0))

    max_z_score = F.greatest(*features)
    reason = F.coalesce(
        *(F.when(F.col(name) == max_z_score, name) for name in features)
    )
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in features) / len(features))
    return (
        visitors.withColumns(
            dict(
                zip(
                    features, map(clipped_z_score, features.values(), feature_quantiles)
                )
            )
        )
        .select(
            *visitors.columns,
            score.alias("score"),
            F.when(max_z_score > 0, reason).alias("reason")
        )
        .withColumn("flagged", F.col("score") >= threshold)
    )


def _anomaly_features() -> dict[str, Column]:
    """Return features that distinguish automated accounts, transformed to be roughly normal for human visitors."""

    def log_odds(count_col: str, total_col: str) -> Column:
        return F.log1p(count_col) - F.log1p(F.col(total_col) - F.col(count_col))

    return {
        "many_accesses": F.log1p("accesses"),
        "many_listings": F.log1p("friends_listed"),
        "seldom_returns_to_a_page": log_odds("pages", "accesses"),
        "mostly_visits_strangers": log_odds("stranger_pages", "pages"),
        "seldom_listed_back": log_odds("unreturned_listings", "friends_listed"),
    }


def _counts(access_logs: DataFrame, friends: DataFrame) -> DataFrame:
    pairs = (
        union_tables(
            access_logs.selectExpr("by_who", "what_page as other", "true as visit"),
            friends.selectExpr(
                "person_id as by_who", "my_friend as other", "true as listing"
            ),
            friends.selectExpr(
                "my_friend as by_who", "person_id as other", "true as listing_back"
            ),
        )
        .filter(F.isnotnull("by_who"))
        .groupBy("by_who", "other")
        .agg(
            F.count("visit").alias("visits"),
            (F.count("listing") > 0).alias("lists"),
            (F.count("listing_back") > 0).alias("listed"),
        )
    )
    is_not_self = F.col("other") != F.col("by_who")
    has_visited = F.col("visits") > 0
    has_out_edge = F.col("lists")
    has_in_edge = F.col("listed")
    return (
        pairs.groupBy("by_who")
        .agg(
            sum_or_zero("visits").alias("accesses"),
            F.count_if(is_not_self & has_visited).alias("pages"),
            F.count_if(is_not_self & has_visited & ~has_out_edge & ~has_in_edge).alias(
                "stranger_pages"
            ),
            F.count_if(is_not_self & has_out_edge).alias("friends_listed"),
            F.count_if(is_not_self & has_out_edge & ~has_in_edge).alias(
                "unreturned_listings"
            ),
        )
        .filter("accesses > 0")
    )
