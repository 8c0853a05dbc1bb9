"""Extract the visible text from web pages."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from kithwork.llm.batches import map_column_in_arrow, text_or_empty
from kithwork.llm.pages.layout import render_page
from kithwork.llm.pages.tree import HtmlPage


def extract_text(
    pages: DataFrame, passthrough_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return ``passthrough_cols``, followed by the ``title`` and all visible ``text`` of each full ``html`` document.

    Block elements such as paragraphs and headings are separated by blank lines. List items are bulleted or numbered
    and indented by level, and table cells are aligned in columns. Navigation and footers are visible, so they are
    kept; ``drop_boilerplate_lines`` removes them downstream. No shuffle is required.

    Malformed markup never raises an error. A null or empty page yields empty text, and a missing title yields a null
    ``title``. Each input row yields one output row; other columns are ignored.
    """
    return map_column_in_arrow(
        pages,
        passthrough_cols,
        text_or_empty("html"),
        _render_pages,
        "title string, text string",
    )


def _render_pages(sources: pa.Array) -> list[tuple]:
    return list(
        zip(
            *(
                (page.title, render_page(page))
                for page in map(HtmlPage, sources.to_pylist())
            )
        )
    )
