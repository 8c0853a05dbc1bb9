"""Mix sources according to target weights, with exact word counts.

Each source gets a target word count, which is met with full epochs of the source followed by a partial epoch in
hash order. Distributed prefix sums over that order locate the document at which the budget runs out. The
resulting quota table has one row per source, so the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.llm.words import WORD_PATTERN, word_count
from kithwork.operators.skew import skew_join
from kithwork.workspace import releasing_shuffles, create_scratch_folder, store

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps each source to its weight; unlisted sources get 0. A sequence is instead assigned round-robin to
    the sources in code point order, nulls last. The total budget is ``scale`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its own word count, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, word count ``size``, ``source_size``, source ``target``, ``taken`` and ``source``.

    ``taken`` is the number of words sampled from the row, including repeats. Within each source it sums to the
    rounded target. The result depends only on the rows and the config, not on the partitioning.

    A null source is treated as its own source, and a null text has no words. Each input row yields one output row.
    Duplicates (same id, source and text) are treated identically: if the cutoff falls on them, they split the
    remaining budget equally, rounded down. Other columns are ignored.
    """
    doc_sizes = store(
        _with_sampling_keys(docs, config, "doc_id", _word_count_column())
    ).rows
    partial_epoch_words = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size"))
        .otherwise(0)
    )
    sampled_words = (F.col("epochs") * F.col("size") + partial_epoch_words).alias(
        "taken"
    )
    quotas = _compute_quotas(doc_sizes, config)
    return skew_join(doc_sizes, quotas, "group").select(
        "doc_id", "size", "source_size", "target", sampled_words, "group.source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per zero-based ``epoch`` in which it is sampled.

    The copy that exhausts a source's budget has its ``text`` truncated after the last word that fits. Rows without
    words are dropped. All columns are preserved, except that an existing ``epoch`` column is overwritten.
    """
    with create_scratch_folder(docs.sparkSession) as scratch:
        quotas = _compute_quotas(
            store(
                _with_sampling_keys(docs, config, _word_count_column()), scratch
            ).rows,
            config,
        )
    non_empty_docs = _with_sampling_keys(
        docs.filter(F.col("text").cast("string").rlike(WORD_PATTERN)),
        config,
        F.struct("*").alias("doc"),
    )
    is_cutoff_doc = (F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0)
    num_copies = F.col("epochs") + F.when(
        (F.col("key") < F.col("cut_key")) | is_cutoff_doc, 1
    ).otherwise(0)
    repeated = (
        skew_join(non_empty_docs, quotas, "group")
        .filter(num_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_copies - 1)))
    )
    full_text = F.col("doc.text").cast("string")
    truncated_text = F.array_join(
        F.slice(
            F.split(full_text, _WORD_END_PATTERN), 1, F.col("cut_words").cast("int")
        ),
        "",
    )
    text = F.when(
        is_cutoff_doc & (F.col("epoch") == F.col("epochs")), truncated_text
    ).otherwise(full_text)
    doc = F.col("doc").withField("text", text).withField("epoch", F.col("epoch"))
    return repeated.select(doc.alias("doc")).select("doc.*")


def _word_count_column() -> Column:
    return word_count(F.col("text").cast("string")).alias("size")


def _with_sampling_keys(
    docs: DataFrame, config: MixConfig, *columns: Column | str
) -> DataFrame:
    """Select ``columns``, a seeded hash ``key`` and ``group``, the source wrapped in a struct for null-safe joins."""
    group = F.struct(F.col("source").cast("string").alias("source"))
    return docs.select(
        group.alias("group"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key"),
        *columns,
    )


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each ``group``'s ``target``, full ``epochs`` and partial-epoch cutoff (``cut_key``, ``cut_words``)."""
    spark = doc_sizes.sparkSession
    with create_scratch_folder(spark) as scratch, releasing_shuffles(spark):
        budgets = _compute_targets(doc_sizes, config, scratch).selectExpr(
            "*",
            "coalesce(bigint(round(target)) div nullif(source_size, 0), 0) as epochs",
            "bigint(round(target)) - epochs * source_size as rest",
        )
        key_totals = doc_sizes.groupBy("group", "key").agg(
            F.sum("size").alias("words"), F.count("*").alias("ties")
        )
        cutoffs = (
            skew_join(
                _with_prefix_sums(key_totals, ["group"], ["key"], "words", scratch),
                budgets,
                "group",
            )
            .filter("before < rest and rest <= before + words")
            .selectExpr(
                "`group`", "key as cut_key", "(rest - before) div ties as cut_words"
            )
        )
        return store(budgets.join(cutoffs, "group", "left")).rows


def _compute_targets(
    doc_sizes: DataFrame, config: MixConfig, scratch: Folder
) -> DataFrame:
    """Compute each ``group``'s ``source_size`` and ``target``. Sources are not collected, as their count is unbounded."""
    source_totals = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    weighted_sources = _with_source_weights(source_totals, config.weights, scratch)
    sources = store(
        weighted_sources, scratch, words=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = config.scale * (sources.figures["words"] or 0)
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    capped_words = 0.0
    uncapped_weight = sources.figures["weight"]
    while (
        uncapped_weight
        and (next_words_per_weight := (budget - (capped_words or 0)) / uncapped_weight)
        > words_per_weight
    ):
        words_per_weight = next_words_per_weight
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
    return sources.rows.select(
        "group", "source_size", F.least(cap, weight * words_per_weight).alias("target")
    )


def _with_source_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scratch: Folder,
) -> DataFrame:
    source_name = F.col("group.source")
    if isinstance(weights, Mapping):
        weights_by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(weights_by_source)).cast("array<string>"),
            F.lit(list(weights_by_source.values())),
        )
        weight = F.when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source_name)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    rank_input = sources.withColumns({"unnamed": source_name.isNull(), "one": F.lit(1)})
    ranked = _with_prefix_sums(rank_input, [], ["unnamed", "group"], "one", scratch)
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("before") % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: str,
    scratch: Folder,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    Range partitioning spreads even the largest group over many partitions, and materializing the result fixes their
    boundaries. Each partition is summed independently, then offset by the group's total in preceding partitions.
    """
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        ),
        scratch,
    ).rows

    def exclusive_sum(col_name: str, window: Window) -> Column:
        return F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(col_name)

    partition_totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum(value_col).alias("total")
    )
    offset = exclusive_sum("total", Window.partitionBy(*group_cols).orderBy("range"))
    local_sum = exclusive_sum(
        value_col, Window.partitionBy(*group_cols, "range").orderBy(*order_cols)
    )
    offsets = partition_totals.select(*group_cols, "range", offset.alias("offset"))
    return partitioned.join(offsets, [*group_cols, "range"]).select(
        *df.columns, (F.col("offset") + local_sum).alias("before")
    )
