"""Evaluate each document's quality relative to other documents with the same language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.llm.quality.mcd import (
    chi_square_quantile,
    fit_mcd_estimates,
    squared_distance,
)
from kithwork.llm.quality.statistics import compute_text_statistics
from kithwork.operators.skew import skew_join
from kithwork.workspace import releasing_shuffles, create_scratch_folder, store

# Maps each feature expression to its standard deviation floor. The arcsine square root transform stabilizes the
# variance of proportions, and logarithms make the ratios nearly independent of text length.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_upper_words / n_words))": 0.08,
    "asin(sqrt(n_letterless_words / n_words))": 0.08,
    "asin(sqrt(n_sentence_ends / n_words))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_REPORT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "distance",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are in repeated n-grams.

    Other documents are scored against an MCD estimate fitted to the most concentrated ``support`` fraction of their
    peer group, and rejected if their distance exceeds a threshold. ``false_alarms`` is that threshold's false
    positive rate for normally distributed data. An estimate requires at least ``min_peers`` distinct documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    false_alarms: float = 1e-6
    min_peers: int = 50

    def __post_init__(self):
        if (
            self.min_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.false_alarms < 1
        ):
            raise ValueError(
                "min_words must be positive, support from 0.5 to below 1, and false_alarms a share"
            )


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, main text statistics, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    Documents are grouped by ``lang`` and ``source``. A group that is too small falls back to its language, then to
    the whole corpus. If the corpus is also too small, ``distance`` is null and only the base checks apply. Estimates
    are fitted on all documents that pass the base checks, deduplicated so that duplicates cannot bias the fit.

    A null language or source is treated as a regular grouping value, and null text has zero words. Each input row
    produces one output row. Other columns are ignored.
    """
    return _verdicts(
        docs_df.select("doc_id", "lang", "source", "text"), rules, "doc_id"
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns. Null and duplicate IDs are supported."""
    join_key = F.struct(
        "doc_id", "lang", "source", F.xxhash64("text").alias("digest")
    ).alias("identity")
    passed_df = _verdicts(
        docs_df.select(join_key, "lang", "source", "text"), rules, "identity"
    ).filter("kept")
    return skew_join(
        docs_df.select(join_key, F.struct("*").alias("doc")),
        passed_df,
        "identity",
        "left_semi",
    ).select("doc.*")


def _verdicts(docs_df: DataFrame, rules: QualityRules, key_col: str) -> DataFrame:
    spark = docs_df.sparkSession
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    stats_df = compute_text_statistics(
        docs_df.withColumn("peers", _peer_groups()), key_col, "peers"
    )
    with create_scratch_folder(spark) as scratch_dir, releasing_shuffles(spark):
        features_df = store(
            stats_df.withColumns({"base_failed": base_failed, "point": feature_vector}),
            scratch_dir,
        ).rows
        scored_df = skew_join(
            features_df,
            _fit_peer_group_estimates(features_df, rules, scratch_dir),
            "peers",
            "left",
        )
        scored_df = scored_df.withColumn(
            "distance", F.sqrt(squared_distance(len(FEATURES)))
        )
        max_distance = chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
        passed = ~F.col("base_failed") & F.coalesce(
            F.col("distance") <= max_distance, F.lit(True)
        )
        return store(
            scored_df.withColumn("kept", passed).select(key_col, *_REPORT_COLUMNS)
        ).rows


def _peer_groups() -> Column:
    """Return a document's peer group keys, ordered from the most specific group to the whole corpus."""
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )


def _fit_peer_group_estimates(
    features_df: DataFrame, rules: QualityRules, scratch_dir: Folder
) -> DataFrame:
    """Fit an estimate per group and return the most specific one available for each distinct ``peers`` array."""
    valid_df = features_df.filter("not base_failed")
    points_df = store(
        valid_df.select(F.explode("peers").alias("group"), "point").distinct(),
        scratch_dir,
    ).rows
    estimates_df = fit_mcd_estimates(
        points_df, list(FEATURES.values()), rules.support, rules.min_peers, scratch_dir
    )
    candidates_df = (
        valid_df.select("peers")
        .distinct()
        .select("peers", F.posexplode("peers").alias("width", "group"))
    )
    most_specific_estimate = F.min_by(F.struct("centre", "whitening"), "width").alias(
        "estimate"
    )
    return store(
        skew_join(candidates_df, estimates_df, "group")
        .groupBy("peers")
        .agg(most_specific_estimate),
        scratch_dir,
    ).rows.select("peers", "estimate.*")
