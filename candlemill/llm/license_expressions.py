"""Parse and evaluate SPDX licence expressions, such as `(MIT OR GPL-2.0+) AND Zlib`."""

import re
from dataclasses import dataclass
from enum import IntEnum


class Restrictiveness(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Licence families, named by their SPDX identifier prefix.
_LICENSE_FAMILIES = {
    Restrictiveness.PUBLIC_DOMAIN: "0bsd cc0 public-domain unlicense wtfpl",
    Restrictiveness.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit python zlib",
    Restrictiveness.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    Restrictiveness.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    Restrictiveness.RESTRICTED: "busl cc-by-nc cc-by-nd proprietary sspl",
}
RESTRICTIVENESS_BY_FAMILY = {
    family: level
    for level, families in _LICENSE_FAMILIES.items()
    for family in families.split()
}

_FAMILY_RE = re.compile(
    f"({'|'.join(sorted(RESTRICTIVENESS_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)
_TOKEN_RE = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Grant:
    """The licence families in an expression and the least restrictive terms that satisfy it."""

    labels: frozenset[str]
    terms: Restrictiveness


def to_postfix(line: str, start: int = 0) -> tuple[list[str], int]:
    """Parse the expression at `start` and return its postfix tokens and end offset.

    Uses the shunting-yard algorithm, with precedence WITH > AND > OR. Parsing stops at the first
    input that cannot continue the expression, such as a comment terminator. Raises ValueError if
    the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_RE.match(line, start):
        token = match[1].lower()
        is_operator = token in _PRECEDENCE and token != "("
        if expects_operand == (is_operator or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif is_operator:
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token in _PRECEDENCE
        start = match.end()
    if expects_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1], start


def evaluate(postfix: list[str]) -> Grant:
    """Evaluate a postfix licence expression.

    OR takes the less restrictive operand, AND takes the more restrictive one, and a WITH exception
    downgrades copyleft to weak copyleft.
    """
    stack: list[Grant] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = match[1] if (match := _FAMILY_RE.match(token)) else "other"
            stack.append(
                Grant(
                    frozenset([label]),
                    RESTRICTIVENESS_BY_FAMILY.get(label, Restrictiveness.UNKNOWN),
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            relaxed_terms = (
                Restrictiveness.WEAK_COPYLEFT
                if left.terms == Restrictiveness.COPYLEFT
                else left.terms
            )
            stack.append(Grant(left.labels, relaxed_terms))
        else:
            combine = min if token == "or" else max
            stack.append(
                Grant(left.labels | right.labels, combine(left.terms, right.terms))
            )
    return stack.pop()
