"""Engagement funnel analysis for page visitors: view, react, follow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.fields import normalize_label
from kithwork.operators.ranking import median_per_group
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

# Funnel stages in order, mapped to the access types that qualify for them.
STAGES = {
    "viewed": ["view"],
    "reacted": ["like", "comment", "share"],
    "followed": ["follow"],
}

_VISITOR_PAGE_KEY = ["by_who", "what_page"]


def engagement_funnel(access_logs: DataFrame) -> DataFrame:
    """For each viewed page, count the visitors at each stage and compute the ``median_seconds`` from view to reaction.

    A visitor reaches a stage at their earliest qualifying event strictly after the previous stage. Visits to one's
    own page and events with a null visitor, page or timestamp are ignored. Each stage is a min aggregation, so a
    visitor's events never need to be collected or sorted.
    """
    valid_events = access_logs.filter("by_who <> what_page and access_time is not null")

    def get_first_events(
        stage: str, previous_stage: DataFrame | None = None
    ) -> DataFrame:
        events = valid_events.filter(
            normalize_label(F.col("access_type")).isin(STAGES[stage])
        ).select(*_VISITOR_PAGE_KEY, "access_time")
        if previous_stage is not None:
            events = skew_join(
                events,
                previous_stage.selectExpr(*_VISITOR_PAGE_KEY, "at as since"),
                _VISITOR_PAGE_KEY,
            ).filter("access_time > since")
        return events.groupBy(events.drop("access_time").columns).agg(
            F.min("access_time").alias("at")
        )

    views = store(get_first_events("viewed")).rows
    reactions = store(get_first_events("reacted", views)).rows
    stage_dfs = zip(STAGES, (views, reactions, get_first_events("followed", reactions)))
    stage_counts = (
        union_tables(
            *(
                df.select("what_page", F.lit(True).alias(stage))
                for stage, df in stage_dfs
            )
        )
        .groupBy("what_page")
        .agg(*(F.count(stage).alias(stage) for stage in STAGES))
    )
    reaction_delays = reactions.selectExpr(
        "what_page", "double(cast(at - since as decimal(20, 6))) as median_seconds"
    )
    return stage_counts.join(
        median_per_group(reaction_delays, "what_page", "median_seconds"),
        "what_page",
        "left",
    )
