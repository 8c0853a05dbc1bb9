"""A lenient HTML tree builder that infers the tags the HTML standard allows a page to omit.

The parser avoids unbounded recursion and full scans of the open element stack, so it runs in linear time even
with deep nesting or unclosed tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

# Element categories from the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
TABLE_SECTION_TAGS = frozenset(["thead", "tbody", "tfoot"])
TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {
        *"address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure".split(),
        *"footer form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
    }
)

# Scope boundaries: a tag cannot close an element outside the nearest enclosing boundary.
_DEFAULT_SCOPE = CELL_TAGS | {"caption", "table", "template", "object"}
_PARAGRAPH_SCOPE = _DEFAULT_SCOPE | {"button"}
_TABLE_SCOPE = frozenset(["table", "template"])
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _DEFAULT_SCOPE | LIST_TAGS),
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "button": ({"button"}, _DEFAULT_SCOPE),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"option", "optgroup"}, _DEFAULT_SCOPE | {"select"}),
    "table": ({"table"}, _DEFAULT_SCOPE - {"table"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(TABLE_SECTION_TAGS | {"caption"}, (TABLE_PART_TAGS, _TABLE_SCOPE)),
}
# These tags are optional, and their positions do not affect the rendered output.
_STRUCTURAL_TAGS = frozenset("html head body colgroup col".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element whose ``children`` are elements and text nodes.

    For tables, ``stray`` holds content found outside any cell (foster-parented content in the HTML standard).
    """

    __slots__ = ("tag", "attributes", "children", "stray")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []
        self.stray: list[Element | str] = []


class HtmlPage:
    """A parsed HTML page with its ``root`` element, ``title`` and embedded stylesheets (``sheets``)."""

    def __init__(self, html: str):
        self.root = Element("body", {})
        self.title: str | None = None
        self.sheets: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add(_unescape_html(html[position : match.start()]))
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag and tag not in _STRUCTURAL_TAGS:
                is_open = self._start(tag, match[3])
                if is_open and tag in RAW_TEXT_TAGS:
                    start = position
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
                    self._add_raw(tag, html[start:position])
        self._add(_unescape_html(html[position:]))

    def _start(self, tag: str, raw_attributes: str = "") -> bool:
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(["p"], _PARAGRAPH_SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag in TABLE_PART_TAGS and not self._enter_table(tag):
            return False

        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        element = Element(
            tag,
            (
                {
                    name.lower(): "".join(value_groups)
                    for name, *value_groups in attribute_matches
                }
                if raw_attributes
                else {}
            ),
        )
        self._add(element, is_table_part=tag in TABLE_PART_TAGS)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/")
            and (tag in ("svg", "math") or self._innermost(["svg", "math"]))
        ):
            return False
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS or tag in _DEFAULT_SCOPE:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        return True

    def _enter_table(self, tag: str) -> bool:
        """Make the table part's parent the current element, creating it if needed. Return False outside a table."""
        table_depth = self._innermost(["table"])
        if table_depth <= self._innermost(["template"]):
            return False
        parent_tags, implied_tag = (
            (["tr"], "tr")
            if tag in CELL_TAGS
            else (TABLE_SECTION_TAGS, "tbody") if tag == "tr" else (["table"], "")
        )
        if self._innermost(parent_tags) < table_depth:
            self._start(implied_tag)
        self._close_from(self._innermost(parent_tags) + 1)
        return True

    def _end(self, tag: str) -> None:
        if self._open[-1].tag == tag and len(self._open) > 1:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._start(tag)
        elif tag == "p":
            if not self._close(["p"], _PARAGRAPH_SCOPE):
                self._add(Element("p", {}))
        elif tag in TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close(
                [tag],
                (
                    ["template"]
                    if tag == "table"
                    else [] if tag == "template" else _TABLE_SCOPE
                ),
            )
        elif tag in BLOCK_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                _DEFAULT_SCOPE | LIST_TAGS if tag == "li" else _DEFAULT_SCOPE,
            )
        elif self._innermost([tag]) >= self._block_depths[-1]:
            self._close([tag], [])

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags, scope) -> bool:
        """Close the innermost element in ``tags``, unless a ``scope`` boundary is open inside it."""
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth > self._innermost(scope)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()

    def _add(self, node: Element | str, is_table_part: bool = False) -> None:
        parent = self._open[-1]
        if not is_table_part and (
            parent.tag in TABLE_SECTION_TAGS or parent.tag in ("table", "tr")
        ):
            self._open[self._innermost(["table"])].stray.append(node)
        else:
            parent.children.append(node)

    def _add_raw(self, tag: str, content: str) -> None:
        is_inert = self._innermost(["template", "svg"])
        if (
            tag == "style"
            and not is_inert
            and self._open[-1].attributes.get("media", "all") in ("all", "screen")
        ):
            self.sheets.append(content)
        if tag == "title" and not is_inert and self.title is None:
            self.title = " ".join(_unescape_html(content).split())
        self._add(_unescape_html(content) if tag == "textarea" else content)


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are replaced first because Python rejects integer strings with thousands of digits.
    """
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
