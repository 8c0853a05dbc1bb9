"""Determine which elements a browser would display with scripting enabled but no scripts executed.

Only CSS that is embedded in the page and applies to all screens is considered. Rules with pseudo-classes or
sibling combinators are ignored, as are attributes on ``html`` and ``body``.
"""

import re
import sys
from collections.abc import Iterator

from kithwork.llm.pages.selectors import MatchContext, SelectorMatcher, Specificity
from kithwork.llm.pages.tree import Element

# Elements that contain metadata, code or fallback content.
NON_RENDERED_TAGS = frozenset(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)

_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE_PATTERN = re.compile(r"([{}])")
# Commas inside parentheses or brackets do not separate selectors.
_SELECTOR_PATTERN = re.compile(
    r"(?:[^,(\[]|\((?:[^()]|\([^)]*+\)?)*+\)?|\[[^\]]*+\]?)++"
)
_INLINE_SPECIFICITY = (sys.maxsize, 0, 0)


class StyleResolver:
    """Resolves ``display``, ``visibility`` and ``white-space`` by importance, then specificity, then source order."""

    def __init__(self, stylesheets: list[str]):
        self._selectors = SelectorMatcher()
        self._by_step: dict[int, dict[str, tuple]] = {}
        for rule_index, (selectors, body) in enumerate(
            rule
            for stylesheet in stylesheets
            for rule in _parse_top_level_rules(stylesheet)
        ):
            if _DECLARATION_PATTERN.search(body.lower()):
                self._add_rule(selectors, body, rule_index)
        self.in_body = self._selectors.in_body()

    def _add_rule(self, selectors: str, body: str, rule_index: int) -> None:
        for step_id, specificity in filter(
            None, map(self._selectors.add, _SELECTOR_PATTERN.findall(selectors))
        ):
            declarations = self._by_step.setdefault(step_id, {})
            for name, ranked_value in _parse_declarations(
                body, specificity, rule_index
            ):
                declarations[name] = max(
                    ranked_value, declarations.get(name, ranked_value)
                )

    def of(
        self, element: Element, context: MatchContext
    ) -> tuple[dict[str, str], MatchContext]:
        """Return the properties set directly on the element and the match context for its children."""
        tag, attributes = element.tag, element.attributes
        if tag in NON_RENDERED_TAGS:
            return {"display": "none"}, context
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {"display": "none"} if is_hidden else {}
        matched_steps, child_context = self._selectors.match(element, context)
        if matched_steps or "style" in attributes:
            declarations = list(
                _parse_declarations(attributes.get("style", ""), _INLINE_SPECIFICITY, 0)
            )
            for step_id in matched_steps:
                declarations += self._by_step.get(step_id, {}).items()
            style |= {
                name: ranked_value[-1] for name, ranked_value in sorted(declarations)
            }
        return style, child_context


def _parse_declarations(
    body: str, specificity: Specificity, rule_index: int
) -> Iterator[tuple[str, tuple]]:
    for declaration_index, (name, value, important) in enumerate(
        _DECLARATION_PATTERN.findall(body.lower())
    ):
        yield name, (bool(important), specificity, rule_index, declaration_index, value)


def _parse_top_level_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule that is not nested in an at-rule such as ``@media``."""
    parts = _BRACE_PATTERN.split(_COMMENT_PATTERN.sub("", stylesheet))
    depth = 0
    selectors = ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        if brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
