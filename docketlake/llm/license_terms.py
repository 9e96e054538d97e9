"""What licences allow, and what an expression such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`` comes to.

Expressions follow the SPDX specification: ``WITH`` binds tighter than ``AND``, and that tighter than ``OR``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from enum import IntEnum


class Terms(IntEnum):
    """Categories of license terms, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    COPYLEFT = 4
    RESTRICTED_USE = 5
    UNKNOWN = 6
    PROPRIETARY = 7


class MalformedExpression(ValueError):
    """Raised when tokens do not form a valid license expression."""


# License families grouped by terms. A family's label is the prefix of its SPDX identifiers, if it has any.
_FAMILIES_BY_TERMS = {
    Terms.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense wtfpl",
    Terms.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ms-pl ncsa odc-by postgresql psf python x11 zlib",
    Terms.WEAK_COPYLEFT: "cddl epl lgpl mpl ms-rl ofl",
    Terms.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    Terms.RESTRICTED_USE: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd elastic sspl",
    Terms.PROPRIETARY: "proprietary",
}
TERMS_BY_FAMILY = {
    label: terms
    for terms, labels in _FAMILIES_BY_TERMS.items()
    for label in labels.split()
}
UNKNOWN = "unknown"

# Exceptions that allow linking to or embedding a copyleft work without inheriting its license.
LINKING_EXCEPTIONS = (
    *(
        "autoconf-exception",
        "bison-exception",
        "classpath-exception",
        "font-exception",
        "gcc-exception",
    ),
    *("linux-syscall-note", "llvm-exception"),
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(
    rb"[ \t]*+([()]|(?i:DocumentRef-[\w.-]++:(?=LicenseRef-))?[A-Za-z0-9](?:[\w.-]*\w)?\+?)"
)
_FAMILY = re.compile(
    f"({'|'.join(sorted(TERMS_BY_FAMILY, key=len, reverse=True))})(?![a-uw-z]|v[a-z])"
)


def family_of(identifier: str) -> str:
    """The label of an identifier's family, whatever its case and version: ``gpl`` for ``GPL-3.0-or-later``."""
    match = _FAMILY.match(identifier.lower())
    return match[1] if match else UNKNOWN


def tokenize_expression(text: bytes, offset: int) -> tuple[list[str], int]:
    """Return the tokens of the expression at ``offset``, with operators uppercased, and its end offset.

    Tokenizing stops at the end of the line, or when a complete expression is followed by anything other than an
    operator, such as a comment terminator or prose.
    """
    tokens, depth, is_complete = [], 0, False
    while match := _TOKEN.match(text, offset):
        token = match[1].decode("ascii")
        is_operator = token.upper() in _PRECEDENCE
        if is_complete and not is_operator:
            break
        tokens.append(token.upper() if is_operator else token)
        depth += (token == "(") - (token == ")")
        offset = match.end()
        is_complete = depth <= 0 and not is_operator
    return tokens, offset


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm (Dijkstra, 1961), at any nesting depth."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise MalformedExpression(f"{token!r} is out of place.")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpression("A bracket is closed that was never opened.")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("The expression is cut off.")
    return output + operator_stack[::-1]


def evaluate(tokens: Iterable[str]) -> Terms:
    """Return the least restrictive terms that satisfy an expression.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive. ``WITH`` combines one license with one
    exception, and reduces copyleft to weak copyleft if the exception is in ``LINKING_EXCEPTIONS``.
    """
    stack: list[Terms | str] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (min if token == "OR" else max)(
                    _resolve_terms(left), _resolve_terms(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            exception_applies = _resolve_terms(
                left
            ) == Terms.COPYLEFT and right.lower().startswith(LINKING_EXCEPTIONS)
            stack.append(
                Terms.WEAK_COPYLEFT if exception_applies else _resolve_terms(left)
            )
        else:
            raise MalformedExpression(
                "WITH has to stand between a licence and an exception."
            )
    return _resolve_terms(stack.pop())


def extract_license_families(tokens: Sequence[str]) -> set[str]:
    """Return the license families named in the tokens, excluding exceptions."""
    operands = (
        token for previous, token in zip(["", *tokens], tokens) if previous != "WITH"
    )
    return {
        family_of(token)
        for token in operands
        if token not in _PRECEDENCE and token not in "()"
    }


def format_expression(tokens: Iterable[str]) -> str:
    """Join tokens into an expression string with conventional spacing."""
    return " ".join(tokens).replace("( ", "(").replace(" )", ")")


def _resolve_terms(operand: Terms | str) -> Terms:
    return (
        TERMS_BY_FAMILY.get(family_of(operand), Terms.UNKNOWN)
        if isinstance(operand, str)
        else operand
    )
