"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithwork.llm import queries
from kithwork.llm.jaccard import join
from kithwork.llm.jaccard.join import drop_near_duplicates, link_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import LARGE_TABLE_CONF, assert_rows, collect_rows


def brute_force_jaccard_clusters(rows, width, similarity):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    threshold = Fraction(str(similarity))
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, count)
        for row, shingles, component_id, count in zip(
            rows, shingle_sets, component_ids, link_counts
        )
    ]


def make_near_duplicate(words, rng, num_edits, spare=10**9):
    """Return a randomly edited copy of ``words``.

    ``spare`` is the vocabulary size for inserted words. With a small value, different copies share some edits.
    """
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(spare)}"
        ] * rng.randint(0, 1)
    return words


def make_near_duplicate_corpus(seed):
    """Generate loose clusters, an edit chain, templated pages, nested prefixes, exact duplicates and unrelated texts."""
    rng = random.Random(seed)
    texts = []
    for cluster in range(4):
        base_words = generate_text(f"cloud{cluster}", 60 + 60 * cluster).split()
        texts += [
            make_near_duplicate(base_words, rng, rng.randint(0, 7), spare=2)
            for _ in range(45)
        ]
    chain_words = generate_text("chain", 150).split()
    texts += [
        chain_words := make_near_duplicate(chain_words, rng, 2) for _ in range(50)
    ]
    template = generate_text("template", 70).split()
    texts += [
        template + generate_text(rng.randrange(25), 24).split()[: rng.randint(8, 24)]
        for _ in range(60)
    ]
    texts += [template[:length] for length in range(1, 70, 2)]
    texts += [
        generate_text(seed + i, 40).split() for i in range(100, 130)
    ] + rng.choices(texts, k=40)
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "École",
    ]
    return list(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("width", "similarity", "block_sets", "large"),
    [(4, 0.85, 1024, False), (5, 0.8, 6, True), (2, 0.5, 16, False)],
)
def test_finds_each_similar_pair_exactly_once(
    spark, configure, width, similarity, block_sets, large
):
    configure(LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "3"} if large else {})
    rows = make_near_duplicate_corpus(width)
    rows += [
        (None, rows[0][1]),
        (None, generate_text("alone", 30)),
        rows[1],
        (rows[2][0], generate_text("other", 300)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("x") for name in ("size", "owner", "node", "n_links")}
    )
    result = link_similar_documents(docs, width, similarity, block_sets=block_sets)
    assert_rows(result, brute_force_jaccard_clusters(rows, width, similarity))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(103)]
    long_text = generate_text("long", 40_000)
    texts = [
        " ".join(words),
        " ".join(words[:88]),
        " ".join(words[16:]),
        long_text,
        long_text + " end",
        long_text + generate_text(1, 9_000),
    ]
    result = link_similar_documents(documents(spark, texts), 4, 0.85)
    assert_rows(
        result.select("doc_id", "component_id"),
        [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3), (5, 5)],
    )


@pytest.fixture
def regions(monkeypatch):
    """Spy on ``join.refine`` to capture the region members before and after recursive refinement."""
    captured, original_refine = {}, join.refine

    def refine_spy(members, *args):
        refined = original_refine(members, *args)
        captured.update(
            before=members.toArrow().to_pylist(), after=refined.toArrow().to_pylist()
        )
        return refined

    monkeypatch.setattr(join, "refine", refine_spy)
    return captured


def test_wide_region_is_split_around_new_pivots(spark, regions):
    rng = random.Random(5)
    prefix = generate_text("trunk", 400).split()
    variants = [prefix + generate_text(f"branch{i}", 130).split() for i in range(5)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    prefix,
                    *(
                        make_near_duplicate(variant, rng, 1)
                        for variant in variants
                        for _ in range(20)
                    ),
                ],
            )
        )
    )
    result = link_similar_documents(documents(spark, rows), 4, 0.85, block_sets=8)
    assert_rows(result, brute_force_jaccard_clusters(rows, 4, 0.85))
    assert len({member["pivot"] for member in regions["before"]}) == 1
    assert len({member["pivot"] for member in regions["after"]}) >= 5
    assert sum(member["home"] for member in regions["after"]) == sum(
        member["home"] for member in regions["before"]
    )


def test_large_cluster_has_one_pivot_and_is_not_replicated(spark, regions):
    text = generate_text("hot", 200)
    texts = (
        [text] * 1000
        + [f"{text} visitor{i}" for i in range(1500)]
        + [generate_text(n, 30) for n in range(500)]
    )
    result = link_similar_documents(documents(spark, texts)).filter(
        "doc_id < 2500 or n_links > 0"
    )
    assert_rows(result.groupBy("component_id", "n_links").count(), [(0, 2499, 2500)])
    assert (
        len(regions["after"]) == 1501
        and len({member["pivot"] for member in regions["after"]}) == 1
    )


def test_deduplication_keeps_one_document_per_component(spark):
    rows = make_near_duplicate_corpus(9)
    canonical_ids = {
        doc_id
        for doc_id, _, component_id, _ in brute_force_jaccard_clusters(rows, 5, 0.8)
        if doc_id == component_id
    }
    expected_rows = [row for row in rows if row[0] in canonical_ids] + [(None, "no id")]
    docs = documents(spark, rows + expected_rows[-3:]).withColumn("doc", F.lit(7))
    assert_rows(
        drop_near_duplicates(docs), [(*row, "en", "web", 7) for row in expected_rows]
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "], ["a b", "A  b", "a c"]])
def test_handles_empty_blank_and_short_inputs(spark, texts):
    result = link_similar_documents(documents(spark, texts), similarity=1)
    assert_rows(result, brute_force_jaccard_clusters(list(enumerate(texts)), 5, 1))


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    rows = collect_rows(
        pq.read_table(f"{small_data}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows(
        queries.near_duplicate_components(spark, small_data),
        brute_force_jaccard_clusters(rows, 4, 0.85),
    )
