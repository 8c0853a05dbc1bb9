"""Test text statistics against reference code, MCD estimates against known distributions, and filtering against labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithwork.llm import queries
from kithwork.llm.quality.mcd import chi_square_quantile, fit_mcd_estimates
from kithwork.llm.quality.rules import drop_low_quality, evaluate_quality
from kithwork.llm.quality.statistics import COUNT_COLUMNS, count_all
from kithwork.workspace import create_scratch_folder, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    split_words,
)
from tests.support import LARGE_TABLE_CONF, assert_rows, collect_rows


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
    }


TEXT_FRAGMENTS = [
    "a b c d ",
    "a b c d\n",
    "x ",
    "X ",
    "\n",
    " \n",
    "#<é> ",
    "\r\n",
    *EDGE_CASE_TEXTS[1:],
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_implementation(texts):
    counts = dict(zip(COUNT_COLUMNS, count_all(pa.array(["before", *texts])[1:])))
    for i, text in enumerate(texts):
        expected = compute_reference_counts(text)
        assert {name: counts[name][i] for name in expected} == expected


@pytest.mark.parametrize(
    ("share", "dimensions", "value"),
    [(0.95, 1, 3.841), (0.975, 3, 9.348), (0.999, 8, 26.124)],
)
def test_chi_square_quantiles_match_tabulated_values(share, dimensions, value):
    assert chi_square_quantile(share, dimensions) == pytest.approx(value, abs=1e-3)


def test_mcd_is_robust_to_one_third_multivariate_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    clean = rng.multivariate_normal([5, -5], covariance, 3000)
    contaminated = np.concatenate(
        [clean[:2000], rng.normal([6.5, -6.5], 0.5, (1000, 2))]
    )
    groups = {
        "clean": clean,
        "tainted": contaminated,
        "flat": np.ones((60, 2)),
        "few": clean[:9],
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    with create_scratch_folder(spark) as scratch_dir:
        points_df = create_small_df(spark, rows, "group string, point array<double>")
        estimates = collect_by_key(
            fit_mcd_estimates(points_df, [0.02, 0.02], 0.6, 50, scratch_dir), "group"
        )

    def get_covariance(name):
        whitening = np.reshape(estimates[name]["whitening"], (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    assert estimates.keys() == {"clean", "tainted", "flat"}
    assert np.allclose(get_covariance("clean"), covariance, atol=0.2)
    assert np.allclose(get_covariance("flat"), np.eye(2) * 0.02**2)
    assert np.allclose(estimates["tainted"]["centre"], [5, -5], atol=0.15)
    assert (
        get_covariance("tainted")[0, 1]
        / get_covariance("tainted").diagonal().prod() ** 0.5
        > 0.9
    )


def test_quality_is_evaluated_per_peer_group(spark, configure):
    configure(LARGE_TABLE_CONF)

    def generate_tabular_text(seed):
        return generate_text(seed, 150).replace(" ", " | ")

    good_rows = [(n, generate_text(n, 30 + 5 * n), "en", "news") for n in range(70)]
    good_rows += [
        (100 + n, generate_tabular_text(n), None, "tables") for n in range(60)
    ]
    good_rows += [
        (200, generate_text("few", 200), "en", None),
        (201, generate_text("long", 30_000), "en", "news"),
        (None, *good_rows[0][1:]),
    ]
    good_rows += [good_rows[1]]
    bad_rows = [
        (300 + n, generate_tabular_text("copy"), "en", "news") for n in range(150)
    ]
    bad_rows += [
        (2, generate_text("loud", 200).upper(), "en", "news"),
        (501, generate_tabular_text("few"), "en", "tiny"),
    ]
    bad_rows += [
        (502, None),
        (503, generate_text("short", 19)),
        (504, generate_text("loop", 40) * 3),
    ]
    docs_df = documents(spark, good_rows + bad_rows).withColumns(
        {name: F.lit(1) for name in ("identity", "doc", "peers", "kept")}
    )
    assert_rows(drop_low_quality(docs_df), [(*row, 1, 1, 1, 1) for row in good_rows])


def test_only_base_rules_apply_when_corpus_is_too_small_for_mcd(spark):
    def make_words(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = [
        None,
        make_words(0, 19),
        make_words(0, 20),
        f"{make_words(0, 51)} {make_words(0, 9)}",
        f"{make_words(0, 50)} {make_words(0, 9)}",
    ]
    quality_df = evaluate_quality(documents(spark, texts)).drop(
        "n_words", "word_chars", "n_symbols", "n_dup_lines"
    )
    expected_base_results = [
        (0, 0, True),
        (1, 0, True),
        (2, 0, False),
        (3, 18, False),
        (4, 18, True),
    ]
    assert_rows(
        quality_df, [(*row, not row[-1], None) for row in expected_base_results]
    )
    assert not collect_rows(evaluate_quality(documents(spark, [])))


def test_quality_verdicts_match_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    labelled_df = (
        queries.quality_verdicts(spark, medium_data)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
