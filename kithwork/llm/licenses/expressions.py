"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND ISC)``, by shunting yard."""

import re
from typing import NamedTuple

from kithwork.llm.licenses.catalogue import (
    COPYLEFT,
    UNKNOWN,
    WEAK_COPYLEFT,
    normalize_license_id,
    get_usage_category,
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]{0,254}[A-Za-z0-9])?\+?)"
)


class LicenseExpression(NamedTuple):
    """A parsed expression: its license ``labels``, its ``usage`` category and its ``end`` offset in the text."""

    labels: list[str]
    usage: int
    end: int


def parse_expression(text: str, start: int = 0) -> LicenseExpression | None:
    """Parse and evaluate the expression at ``start``. Return None if it is missing or malformed.

    Parsing stops at the end of the line or at the first unexpected token, such as prose or a comment terminator.
    OR takes the more permissive usage of its operands, and AND the more restrictive. WITH an exception relaxes
    copyleft to weak copyleft; any other WITH clause may be a restriction, so the usage is at best unknown.
    """
    postfix, end = to_postfix(text, start)
    if not postfix:
        return None
    labels, usage_stack = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            labels.append(normalize_license_id(token))
            usage_stack.append(get_usage_category(labels[-1]))
            continue
        right, left = usage_stack.pop(), usage_stack.pop()
        if token != "with":
            usage_stack.append(max(left, right) if token == "or" else min(left, right))
        elif re.search("exception|note", labels.pop()):
            usage_stack.append(WEAK_COPYLEFT if left == COPYLEFT else left)
        else:
            usage_stack.append(min(left, UNKNOWN))
    return LicenseExpression(labels, usage_stack[0], end)


def to_postfix(text: str, start: int = 0) -> tuple[list[str], int]:
    """Return the lower-cased tokens in postfix order (empty if malformed) and the expression's end offset."""
    output = []
    operator_stack = []
    previous_token = "("
    depth = 0
    end = start
    while match := _TOKEN_PATTERN.match(text, end):
        token = match[1].lower()
        if _expects_operand(previous_token):
            if (
                token in _PRECEDENCE
                or token == ")"
                or (token == "(" and previous_token == "with")
            ):
                break
            (operator_stack if token == "(" else output).append(token)
            depth += token == "("
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")" and depth:
            output += iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
        previous_token, end = token, match.end()
    if depth or _expects_operand(previous_token):
        return [], start
    return output + operator_stack[::-1], end


def _expects_operand(previous_token: str) -> bool:
    return previous_token == "(" or previous_token in _PRECEDENCE
