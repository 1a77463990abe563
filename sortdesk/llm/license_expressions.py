"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``: reading and evaluating them.

The syntax is that of the SPDX specification, in any case: WITH binds tighter than AND, and AND tighter than OR.
"""

import re
from collections.abc import Iterable, Mapping
from enum import IntEnum
from typing import NamedTuple

AND, OR, WITH = "AND", "OR", "WITH"
_PRECEDENCE = {OR: 1, AND: 2, WITH: 3}
_TOKEN = re.compile(r"[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?|\S")
_VERSION_RANGE = re.compile(r"(\+|-only|-or-later)\Z")
_CC_VERSION = re.compile(r"\A(cc0|cc-[a-z-]+)-\d.*")


class Terms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


# Common license labels by category. Restricted licenses prohibit commercial use or derivative works.
_LABELS_BY_TERMS = {
    Terms.PUBLIC_DOMAIN: "0bsd cc0 public-domain unlicense",
    Terms.PERMISSIVE: "apache-2 bsd bsd-2-clause bsd-3-clause bsl-1 cc-by isc mit mit-0 odc-by-1 psf-2 zlib",
    Terms.WEAK_COPYLEFT: "cddl-1 epl epl-1 epl-2 lgpl lgpl-2 lgpl-2.1 lgpl-3 mpl mpl-1.1 mpl-2",
    Terms.COPYLEFT: "agpl agpl-3 cc-by-sa eupl-1.2 gfdl gfdl-1.3 gpl gpl-2 gpl-3 odbl-1",
    Terms.RESTRICTED: "cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd",
    Terms.RESERVED: "all-rights-reserved",
}
TERMS_BY_LABEL = {
    label: terms
    for terms, labels in _LABELS_BY_TERMS.items()
    for label in labels.split()
}
# Exceptions that stop copyleft from extending to works that only use or link to the licensed work.
LINKING_EXCEPTIONS = frozenset(
    "bison-exception-2.2 classpath-exception-2 font-exception-2 gcc-exception-3.1 linux-syscall-note".split()
)


class Expression(NamedTuple):
    """The tokens of a well-formed expression, in both infix (source) and postfix (evaluation) order."""

    infix: list[str]
    postfix: list[str]

    def __str__(self) -> str:
        return " ".join(self.infix).replace("( ", "(").replace(" )", ")")

    def licenses(self) -> set[str]:
        """Return the license labels, excluding exceptions."""
        token_pairs = zip(["", *self.infix], self.infix)
        return {
            token
            for previous, token in token_pairs
            if _is_label(token) and previous != WITH
        }


class LicenseChoice(NamedTuple):
    """A set of licenses that together satisfy an expression, and the most restrictive of their terms."""

    terms: Terms
    labels: set[str]


def normalize_license_id(identifier: str) -> str:
    """Lowercase an identifier and strip any version range, trailing ``.0`` or Creative Commons version."""
    return _CC_VERSION.sub(
        r"\1", _VERSION_RANGE.sub("", identifier.lower())
    ).removesuffix(".0")


def tokenize(text: str) -> Iterable[str]:
    """Lazily yield operators, normalized labels and any other non-whitespace characters."""
    for match in _TOKEN.finditer(text):
        yield (
            match[0].upper()
            if match[0].upper() in _PRECEDENCE
            else normalize_license_id(match[0])
        )


def _is_label(token: str) -> bool:
    return token[:1].isalnum() and token.isascii() and token not in _PRECEDENCE


def parse(tokens: Iterable[str]) -> Expression | None:
    """Parse the leading expression in ``tokens`` with the shunting-yard algorithm, or return None if malformed.

    Parsing stops at the first token that cannot continue the expression, such as a comment terminator or trailing
    prose. An unclosed parenthesis, a missing operand or a WITH that does not join two single labels is malformed.
    """
    infix = []
    postfix = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and _is_label(token):
            postfix.append(token)
            expects_operand = False
        elif expects_operand and token == "(" and infix[-1:] != [WITH]:
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            or token == WITH
            and (infix[-1] == ")" or infix[-2:-1] == [WITH])
        ):
            return None
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                postfix.append(operator)
            depth -= 1
        else:
            break
        infix.append(token)
    return (
        None
        if expects_operand or depth
        else Expression(infix, postfix + operator_stack[::-1])
    )


def evaluate(
    expression: Expression, terms: Mapping[str, Terms] = TERMS_BY_LABEL
) -> LicenseChoice:
    """Return the least restrictive choice of licenses that satisfies the expression.

    OR selects the less restrictive operand, or the left one on a tie. AND requires both operands.
    """
    stack: list[LicenseChoice] = []
    for token in expression.postfix:
        if token not in _PRECEDENCE:
            stack.append(LicenseChoice(terms.get(token, Terms.UNKNOWN), {token}))
            continue
        right, left = stack.pop(), stack.pop()
        if token == OR:
            stack.append(right if right.terms < left.terms else left)
        elif token == AND:
            smaller, larger = sorted([left.labels, right.labels], key=len)
            larger |= smaller
            stack.append(LicenseChoice(max(left.terms, right.terms), larger))
        else:
            weakens_copyleft = (
                left.terms == Terms.COPYLEFT and right.labels <= LINKING_EXCEPTIONS
            )
            stack.append(
                left._replace(terms=Terms.WEAK_COPYLEFT) if weakens_copyleft else left
            )
    return stack[0]
