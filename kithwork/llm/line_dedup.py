"""Remove boilerplate: lines that repeat across a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.barriers import with_pushdown_barrier
from kithwork.llm.words import WHITE_SPACE
from kithwork.operators.skew import skew_join
from kithwork.workspace import releasing_shuffles, store

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of an absolute URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from each ``text`` the lines that appear on more than ``ratio`` of its ``host``'s pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their content. Lines
    are split on ``\\n``, trimmed and compared by 64-bit hash. A line counts once per page, and blank lines are
    always kept. The result has the columns of ``pages`` plus ``n_lines`` and ``n_dropped_lines``, which overwrite
    any existing columns with those names.

    Each input row is a page and yields one output row, even if it is a duplicate or loses all its lines. A null
    text stays null and has zero lines. Pages without a host belong to no site, so they are left unchanged.

    Counting lines shuffles only their hashes, after partial aggregation in each task. The length of a host's
    boilerplate list is less than its mean lines per page divided by ``ratio``, regardless of its page count.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    text = F.col("text").cast("string")
    page_lines = pages.select(
        host.alias("host"),
        F.split(text, "\n").alias("lines"),
        F.struct("*").alias("page"),
    )
    with releasing_shuffles(pages.sparkSession):
        boilerplate = store(
            _find_boilerplate_by_host(page_lines, ratio, min_pages)
        ).rows
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(_hash_line(line), F.col("boilerplate")),
    )
    cleaned = skew_join(page_lines, boilerplate, "host", "left").select(
        "page",
        F.array_size("lines").alias("n_lines"),
        with_pushdown_barrier(kept=content_lines),
    )
    page = (
        F.col("page")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
        .withField(
            "n_dropped_lines",
            F.coalesce(F.col("n_lines") - F.array_size("kept"), F.lit(0)).cast("long"),
        )
    )
    return cleaned.select(page.alias("page")).select("page.*")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _find_boilerplate_by_host(
    page_lines: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``host`` that has ``boilerplate``, given as a sorted array of line hashes."""
    pages_with_host = page_lines.filter(F.isnotnull("host"))
    page_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_hashes = F.array_remove(
        F.array_distinct(F.transform("lines", _hash_line)), _hash_line(F.lit(""))
    )
    line_counts = (
        pages_with_host.select("host", F.explode(line_hashes).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    return (
        skew_join(line_counts.filter(F.col("count") >= min_pages), page_counts, "host")
        .filter(F.col("count") / F.col("host_pages") > ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, as linear scans are quadratic on very long pages. False for a null array."""
    steps = F.array_repeat(value, F.log2(F.array_size(sorted_array)).cast("int") + 1)

    def bisect_step(bounds: Column, target: Column) -> Column:
        middle = F.shiftright(bounds["low"] + bounds["high"] + 1, 1)
        in_upper_half = F.get(sorted_array, middle) <= target
        return F.when(in_upper_half, bounds.withField("low", middle)).otherwise(
            bounds.withField("high", middle - 1)
        )

    initial_bounds = F.struct(
        F.lit(0).alias("low"), (F.array_size(sorted_array) - 1).alias("high")
    )
    return F.get(
        sorted_array, F.aggregate(steps, initial_bounds, bisect_step)["low"]
    ).eqNullSafe(value)
