"""Tests for source mixing, checked against hand-computed targets and a sequential reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kithwork.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    split_words,
)
from tests.support import LARGE_TABLE_CONF, assert_rows, get_physical_plan, collect_rows

RECIPE = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def sources(**doc_counts):
    """Generate rows with the given number of ten-word documents per source."""
    source_names = [
        None if name == "null" else name
        for name, count in doc_counts.items()
        for _ in range(count)
    ]
    return [
        (doc_id, generate_text(doc_id, 10), "en", name)
        for doc_id, name in enumerate(source_names)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are Z 3, a 1, é 2, null 3. Z is capped immediately, é only after redistribution.
    plan = plan_mix(documents(spark, sources(a=40, Z=5, é=21, null=36)), RECIPE)
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max(F.col("taken") / F.col("size"))
    )
    expected = [
        ("Z", 50, 100.0, 100, 2.0),
        ("a", 400, 290.0, 290, 1.0),
        ("é", 210, 420.0, 420, 2.0),
    ]
    assert_rows(totals, [*expected, (None, 360, 720.0, 720, 2.0)])
    assert not any(
        keyword in get_physical_plan(plan) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_cutoff_follows_hash_order_across_ranges_and_output_matches_plan(
    spark, configure
):
    configure(LARGE_TABLE_CONF)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 5000),
        *(generate_text(i, i % 37) for i in range(300)),
    ]
    source_names = ["hot", "hot", None, "cold", "unlisted"]
    rows = [
        (doc_id, text, None, source_names[doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    config = MixConfig({"hot": 5, "cold": 1, None: 2.5}, scale=1.1, seed=3)
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("group", "key", "size", "doc", "epoch")}
    )
    plan = collect_by_key(plan_mix(docs, config))

    budget = 1.1 * sum(len(split_words(text)) for text in texts)
    hash_ordered_rows = collect_rows(
        docs.orderBy(F.xxhash64(F.lit(3), "doc_id", "text")).select("doc_id", "source")
    )
    for source in ("hot", "cold", None, "unlisted"):
        sizes = {
            doc_id: len(split_words(texts[doc_id]))
            for doc_id, name in hash_ordered_rows
            if name == source
        }
        remaining, expected_counts = (
            round(budget * config.weights.get(source, 0) / 8.5),
            Counter(),
        )
        while remaining:
            for doc_id, size in sizes.items():
                expected_counts[doc_id] += min(size, remaining)
                remaining -= min(size, remaining)
        assert all(plan[doc_id]["taken"] == expected_counts[doc_id] for doc_id in sizes)

    output_counts = Counter()
    for row in mix_sources(docs.repartition(7), config).collect():
        assert texts[row.doc_id].startswith(row.text) and (row.key, row.doc) == (
            "key",
            "doc",
        )
        output_counts[row.doc_id] += len(split_words(row.text))
    assert output_counts == {
        doc_id: row["taken"] for doc_id, row in plan.items() if row["taken"]
    }


def test_duplicate_rows_are_truncated_equally(spark):
    docs = documents(spark, [(None, " a b\n c d ")] * 3)
    assert_rows(plan_mix(docs, RECIPE), [(None, 4, 12, 18.0, 6, "web")] * 3)
    assert_rows(
        mix_sources(docs, RECIPE).select("text", "epoch"),
        [(" a b\n c d ", 0), (" a b", 1)] * 3,
    )


def test_budget_above_all_caps_uses_max_epochs(spark):
    plan = plan_mix(
        documents(spark, sources(a=2, b=1)), MixConfig([1, 9], scale=10, max_epochs=3)
    )
    assert_rows(plan.select("taken"), [(30,)] * 3)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    assert_rows(
        plan_mix(docs, RECIPE),
        [(doc_id, 0, 0, 0.0, 0, "web") for doc_id in range(len(texts))],
    )
    assert not collect_rows(mix_sources(docs, RECIPE))


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": {"a": -1}}, {"weights": [1], "scale": -1}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
