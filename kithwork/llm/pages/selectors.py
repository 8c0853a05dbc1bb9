"""Match all of a page's CSS selectors in a single top-down tree traversal.

A selector such as ``ul.menu > li [data-state=closed]`` is a chain of steps (compound selectors). Selectors with a
common prefix share those steps. Each element passes its partial matches to its children, so ancestors are never
revisited.
"""

import re
from typing import NamedTuple

from kithwork.llm.pages.tree import Element

_CONDITION_PATTERN = (
    r"""[.#][\w-]++|\[\s*+[\w-]++\s*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]"""
)
_STEP_PATTERN = re.compile(
    rf"(\A|\s*+>\s*+|\s++)(?=[\w*.#\[])(\*|[\w-]*+)((?:{_CONDITION_PATTERN})*+)"
)

# CSS specificity as counts of (IDs, classes and attributes, tags). The more specific rule takes precedence.
Specificity = tuple[int, int, int]


class _PartialMatch(NamedTuple):
    """Records that an ancestor matched ``step``. If ``is_parent`` is set, that ancestor is the direct parent."""

    step: int
    is_parent: bool


# The partial matches that are active at a given position in the tree.
MatchContext = frozenset[_PartialMatch]

_INITIAL_MATCH = _PartialMatch(0, False)


class SelectorMatcher:
    """Matches tag, class, ID and attribute selectors joined by descendant or child combinators."""

    def __init__(self):
        self._numbers: dict[tuple[_PartialMatch, frozenset[str]], int] = {}
        self._by_trait: dict[str, dict[_PartialMatch, dict[int, frozenset[str]]]] = {}
        self._continued: set[_PartialMatch] = set()

    def add(self, selector: str) -> tuple[int, Specificity] | None:
        """Register a selector and return its final step ID and specificity, or None if it is unsupported."""
        steps = _parse_selector(selector.strip())
        if not steps:
            return None
        step_id = _INITIAL_MATCH.step
        for is_child, features in steps:
            partial_match = _PartialMatch(step_id, is_child)
            required_features = frozenset(features)
            step_id = self._numbers.setdefault(
                (partial_match, required_features), len(self._numbers) + 1
            )
            self._by_trait.setdefault(features[-1], {}).setdefault(partial_match, {})[
                step_id
            ] = required_features
            self._continued.add(partial_match)
        prefixes = [
            feature[0]
            for _, features in steps
            for feature in features
            if feature != "*"
        ]
        num_ids, num_classes = prefixes.count("#"), prefixes.count(
            "."
        ) + prefixes.count("[")
        return step_id, (num_ids, num_classes, len(prefixes) - num_ids - num_classes)

    def in_body(self) -> MatchContext:
        """Return the match context for direct children of ``body``."""
        context = frozenset([_INITIAL_MATCH])
        for tag in ("html", "body"):
            _, context = self.match(Element(tag, {}), context)
        return context

    def match(
        self, element: Element, context: MatchContext
    ) -> tuple[list[int], MatchContext]:
        """Return the IDs of the steps the element matches and the match context for its children."""
        if not self._numbers:
            return [], context
        features = _get_element_features(element)
        matched_steps = [
            step_id
            for feature in features & self._by_trait.keys()
            for partial_match in self._by_trait[feature].keys() & context
            for step_id, required_features in self._by_trait[feature][
                partial_match
            ].items()
            if required_features <= features
        ]
        new_matches = {
            _PartialMatch(step_id, is_parent)
            for step_id in matched_steps
            for is_parent in (False, True)
        }
        child_context = frozenset(
            partial_match for partial_match in context if not partial_match.is_parent
        ) | (new_matches & self._continued)
        return matched_steps, context if child_context == context else child_context


def _parse_selector(selector: str) -> list[tuple[bool, list[str]]]:
    """Parse a selector into steps of (uses child combinator, required features). Return [] if it is unsupported."""
    steps, position = [], 0
    while (match := _STEP_PATTERN.match(selector, position)) and match.end() > position:
        conditions = map(_normalize_condition, re.findall(_CONDITION_PATTERN, match[3]))
        steps.append((">" in match[1], [match[2].lower() or "*", *conditions]))
        position = match.end()
    return steps if position == len(selector) else []


def _normalize_condition(condition: str) -> str:
    if not condition.startswith("["):
        return condition
    name, equals, value = map(str.strip, condition[1:-1].partition("="))
    unquoted = value[1:-1] if value.startswith(("'", '"')) else value
    return f"[{name.lower()}{equals}{unquoted}]"


def _get_element_features(element: Element) -> set[str]:
    attributes = element.attributes
    features = {"*", element.tag, "#" + attributes.get("id", "")}
    features.update("." + name for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        features.update([f"[{name}]", f"[{name}={value}]"])
    return features
