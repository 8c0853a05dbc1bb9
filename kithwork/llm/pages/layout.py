"""Render the visible content of an HTML tree as plain text."""

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from kithwork.llm.pages.grid import TableCell, format_table
from kithwork.llm.pages.selectors import MatchContext
from kithwork.llm.pages.tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    HtmlPage,
)
from kithwork.llm.pages.visibility import StyleResolver

# Block elements surrounded by blank lines. Other block elements only start a new line.
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
_INDENTED_TAGS = frozenset(["blockquote", "dd"])
_BLOCK_DISPLAYS = frozenset(
    ["block", "flex", "flow-root", "grid", "list-item", "table", "table-row"]
)
_PRESERVE_WHITESPACE_VALUES = frozenset(["break-spaces", "pre", "pre-line", "pre-wrap"])
_SECTION_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}

# Cap indentation so that output size does not grow quadratically with nesting depth.
_MAX_INDENT = 40
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")


class TextBuffer:
    """Accumulates output lines.

    Line breaks, spaces and list markers are deferred until text is written, so empty elements produce no output.
    """

    def __init__(self):
        self.indent = 0
        self.markers: list[str] = []
        self._lines: list[list[str]] = []
        self._breaks = 1
        self._space = False

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        """Write text, collapsing consecutive whitespace."""
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks:
            if self._lines:
                self._lines += [[]] * (self._breaks - 1)
            self._lines.append(
                ["".join(self.markers).rjust(min(self.indent, _MAX_INDENT))]
            )
            self.markers.clear()
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def lines(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]


class _LayoutContext(NamedTuple):
    """Layout state inherited by an element's children."""

    canvas: TextBuffer
    context: MatchContext
    visible: bool = True
    keeps_spaces: bool = False
    in_list: bool = False


# An element's layout generator yields its children's generators, which the caller runs in order.
_LayoutGenerator = Iterator["_Layout"]


def render_page(page: HtmlPage) -> str:
    """Return the page's visible text. Uses an explicit stack so that deep nesting cannot hit the recursion limit."""
    buffer = TextBuffer()
    style_resolver = StyleResolver(page.sheets)
    stack = [
        _Renderer(style_resolver).nodes(
            page.root.children, _LayoutContext(buffer, style_resolver.in_body)
        )
    ]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return "\n".join(buffer.lines())


class _Renderer:
    def __init__(self, style_resolver: StyleResolver):
        self._styles = style_resolver

    def nodes(
        self,
        nodes: list[Element | str],
        ctx: _LayoutContext,
        item_numbers: Iterator[int] | None = None,
    ) -> _LayoutGenerator:
        """Render sibling nodes. ``item_numbers`` supplies the numbering when their parent is an ordered list."""
        for node in nodes:
            if isinstance(node, str):
                write = ctx.canvas.verbatim if ctx.keeps_spaces else ctx.canvas.flow
                write(node if ctx.visible else " ")
            elif resolved := self._shown(node, ctx):
                marker = "- " if node.tag == "li" else ""
                if marker and item_numbers:
                    item_numbers = (
                        count(_get_int_attribute(node, "value", 0))
                        if "value" in node.attributes
                        else item_numbers
                    )
                    marker = f"{next(item_numbers)}. "
                yield self._element(node, *resolved, marker)

    def _shown(
        self, element: Element, ctx: _LayoutContext
    ) -> tuple[str, _LayoutContext] | None:
        """Return the element's ``display`` (empty if unset) and child context, or None if it is not displayed."""
        style, match_context = self._styles.of(element, ctx.context)
        if match_context is not ctx.context:
            ctx = ctx._replace(context=match_context)
        if element.tag in _PREFORMATTED_TAGS or "white-space" in style:
            ctx = ctx._replace(
                keeps_spaces=style.get("white-space", "pre")
                in _PRESERVE_WHITESPACE_VALUES
            )
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            ctx = ctx._replace(visible=style["visibility"] == "visible")
        return (
            None if style.get("display") == "none" else (style.get("display", ""), ctx)
        )

    def _element(
        self, element: Element, display: str, ctx: _LayoutContext, marker: str
    ) -> _LayoutGenerator:
        tag, buffer = element.tag, ctx.canvas
        if element.stray:
            yield self.nodes(element.stray, ctx)
        num_breaks = _count_line_breaks(tag, display, ctx.in_list)
        indent = 4 if tag in _INDENTED_TAGS else len(marker)
        buffer.separate(num_breaks)
        if num_breaks:
            buffer.indent += indent
            buffer.markers.append(marker.ljust(indent))
        yield self._content(element, ctx)
        if num_breaks:
            buffer.indent -= indent
            del buffer.markers[-1:]
        buffer.separate(num_breaks)

    def _content(self, element: Element, ctx: _LayoutContext) -> _LayoutGenerator:
        tag, children = element.tag, element.children
        if tag == "table":
            return self._table(element, ctx)
        if tag in LIST_TAGS:
            return self.nodes(
                children,
                ctx._replace(in_list=True),
                _list_item_numbers(element) if tag == "ol" else None,
            )
        if tag == "br":
            ctx.canvas.break_line()
        elif tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        elif tag == "button":
            children = [" ", *children, " "]
        return self.nodes(children, ctx)

    def _parts(
        self, elements: list[Element], ctx: _LayoutContext
    ) -> Iterator[tuple[Element, _LayoutContext]]:
        return (
            (element, resolved[1])
            for element in elements
            if (resolved := self._shown(element, ctx))
        )

    def _table(self, table: Element, ctx: _LayoutContext) -> _LayoutGenerator:
        rows = []
        sections = sorted(
            table.children, key=lambda section: _SECTION_ORDER[section.tag]
        )
        for section, section_ctx in self._parts(sections, ctx):
            if section.tag == "caption":
                yield self.nodes([section], ctx)
                continue
            for row, row_ctx in self._parts(section.children, section_ctx):
                rows.append([])
                for cell, cell_ctx in self._parts(row.children, row_ctx):
                    cell_buffer = TextBuffer()
                    yield self.nodes(
                        cell.children,
                        cell_ctx._replace(canvas=cell_buffer, in_list=False),
                    )
                    spans = (
                        max(1, _get_int_attribute(cell, name, 1))
                        for name in ("colspan", "rowspan")
                    )
                    rows[-1].append(TableCell(cell_buffer.lines(), *spans))
        ctx.canvas.verbatim("\n".join(format_table(rows)))


def _count_line_breaks(tag: str, display: str, in_list: bool) -> int:
    if display.startswith("inline") and tag not in ("li", "table"):
        return 0
    if tag in _PARAGRAPH_BREAK_TAGS and not (in_list and tag in LIST_TAGS):
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _list_item_numbers(ordered_list: Element) -> Iterator[int]:
    if "reversed" not in ordered_list.attributes:
        return count(_get_int_attribute(ordered_list, "start", 1))
    num_items = sum(
        isinstance(child, Element) and child.tag == "li"
        for child in ordered_list.children
    )
    return count(_get_int_attribute(ordered_list, "start", num_items), -1)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
