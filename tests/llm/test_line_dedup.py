"""Tests for boilerplate line removal."""

from pyspark.sql import functions as F

from kithwork.llm.line_dedup import drop_boilerplate_lines, extract_host
from kithwork.llm.pages.extraction import extract_text
from kithwork.workspace import create_small_df
from tests.llm.corpus import documents
from tests.support import LARGE_TABLE_CONF, assert_rows, get_physical_plan, collect_rows


def run_line_dedup(docs, **kwargs):
    return drop_boilerplate_lines(docs, F.col("source"), **kwargs).drop(
        "lang", "source"
    )


def test_line_frequency_is_computed_per_host(spark, configure):
    configure(LARGE_TABLE_CONF)
    rows = [
        (1, "Menu\nhalf\nfirst\n\nMenu", "en", "a"),
        (2, " Menu\r\nhalf\n\nsecond", "en", "a"),
        (3, "Menu", "en", "a"),
        (4, None, "en", "a"),
        (5, "Menu\necho\necho\necho", "en", "b"),
        *[(6 + i, "Menu" if i == 0 else "", "en", "b") for i in range(3)],
        *[(9, "hostless", "en", None)] * 3,
        (10, "only page", "en", "c"),
    ]
    assert_rows(
        run_line_dedup(documents(spark, rows), ratio=0.5, min_pages=2),
        [
            (1, "half\nfirst\n", 5, 2),
            (2, "half\n\nsecond", 4, 1),
            (3, "", 1, 1),
            (4, None, 0, 0),
            (5, "Menu\necho\necho\necho", 4, 0),
            (6, "Menu", 1, 0),
            (7, "", 1, 0),
            (8, "", 1, 0),
            *[(9, "hostless", 1, 0)] * 3,
            (10, "only page", 1, 0),
        ],
    )


def test_removes_shared_lines_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(20_000))
    docs = documents(
        spark, [f"top {page}\n{boilerplate}\nend {page}" for page in range(3)]
    )
    assert_rows(
        run_line_dedup(docs),
        [(page, f"top {page}\nend {page}", 20_002, 20_000) for page in range(3)],
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    extra_columns = {
        name: F.lit(name)
        for name in (
            "host",
            "page",
            "lines",
            "kept",
            "boilerplate",
            "_route",
            "a.b",
            "n_lines",
        )
    }
    result = drop_boilerplate_lines(
        documents(spark, ["x\ny", "x", "x"]).withColumns(extra_columns), F.col("source")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *extra_columns,
        "n_dropped_lines",
    ]
    assert min(collect_rows(result)) == (
        0,
        "y",
        "en",
        "web",
        *list(extra_columns)[:-1],
        2,
        1,
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert not collect_rows(run_line_dedup(documents(spark, [])))


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://me@WWW.Example.org:8080/a?b=//c": "www.example.org",
        "//example.net#top": "example.net",
        "http://[::1]:80/": "[::1]",
        "/relative//path": None,
        None: None,
    }
    urls = create_small_df(spark, [(url,) for url in expected_hosts], "url string")
    assert_rows(
        urls.select("url", extract_host(F.col("url"))), list(expected_hosts.items())
    )


def test_removes_site_navigation_from_extracted_pages(spark):
    rows = [
        (
            n,
            f"http://example.org/{n}",
            f"<ul><li>Home<li>News</ul><p>Story {n}<footer>Imprint",
        )
        for n in range(4)
    ]
    pages = extract_text(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    texts = drop_boilerplate_lines(pages, extract_host(F.col("url"))).select(
        F.btrim("text", F.lit("\n"))
    )
    assert_rows(texts, [(f"Story {n}",) for n in range(4)])
