"""Predict visitor churn from access logs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.models.logistic import fit_logistic
from kithwork.operators.people import registered_ids
from kithwork.workspace import store

HORIZON_DAYS = 44

_FEATURES = ["silence", "tenure", "recent_accesses", "all_accesses"]


def predict_inactivity(
    profiles: DataFrame,
    access_logs: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the ``probability`` that each registered prior visitor is inactive for ``horizon_days`` from ``cutoff``.

    The model is trained on features from one horizon earlier, whose labels are known by the cutoff, and then applied
    to features as of the cutoff. Later accesses are used only for ``inactive``, the ground-truth label for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    access_time = F.col("access_time")
    visitors = (
        access_logs.filter(access_time < timestamp_ntz_literal(cutoff + horizon))
        .groupBy(F.col("by_who").alias("person_id"))
        .agg(
            _features_and_outcome(cutoff - horizon, horizon).alias("past"),
            _features_and_outcome(cutoff, horizon).alias("present"),
        )
        .filter("present.known")
    )
    registered_visitors = store(
        visitors.join(registered_ids(profiles), "person_id", "left_semi")
    ).rows
    probability = fit_logistic(
        registered_visitors.select("past.*").filter("known"), _FEATURES, "inactive"
    )
    return registered_visitors.select("person_id", "present.*").select(
        "person_id", "inactive", probability.alias("probability")
    )


def _features_and_outcome(as_of: datetime, horizon: timedelta) -> Column:
    """Return an aggregate expression for a visitor's features before ``as_of`` and label over the next ``horizon``."""
    access_time = F.col("access_time")
    as_of_ts = timestamp_ntz_literal(as_of)
    prior_access_time = F.when(access_time < as_of_ts, access_time)

    def days_since(timestamp: Column) -> Column:
        return (as_of_ts - timestamp).cast("long") / 86400

    def log_bin(value: Column) -> Column:
        """Bin on a log scale in steps of 0.5, so that a feature has at most a few dozen distinct values."""
        return F.round(F.log1p(value) * 2) / 2

    return F.struct(
        (F.count(prior_access_time) > 0).alias("known"),
        log_bin(days_since(F.max(prior_access_time))).alias("silence"),
        log_bin(days_since(F.min(prior_access_time))).alias("tenure"),
        log_bin(
            F.count_if(prior_access_time >= timestamp_ntz_literal(as_of - 2 * horizon))
        ).alias("recent_accesses"),
        log_bin(F.count(prior_access_time)).alias("all_accesses"),
        (
            F.count_if(
                (access_time >= as_of_ts)
                & (access_time < timestamp_ntz_literal(as_of + horizon))
            )
            == 0
        ).alias("inactive"),
    )
