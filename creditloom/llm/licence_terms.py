"""Licence categories and evaluation of SPDX expressions such as ``MIT OR (GPL-2.0 AND ISC)``."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum


class LicenceCategory(IntEnum):
    """Licence categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# Licence families, as SPDX identifier prefixes. RESTRICTED licences prohibit commercial use or modification.
_FAMILIES_BY_CATEGORY = {
    LicenceCategory.RESERVED: "all-rights-reserved",
    LicenceCategory.RESTRICTED: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd",
    LicenceCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl sspl",
    LicenceCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    LicenceCategory.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit odc-by postgresql psf x11 zlib",
    LicenceCategory.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense",
}
CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families.split()
}
# Exceptions that let other works use a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = {
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class ParsedLicence:
    """The licences named in an expression and the most permissive category that the expression allows."""

    labels: frozenset[str]
    terms: LicenceCategory


def normalise_identifier(identifier: str) -> str:
    """Lower-case an identifier and strip ``.0`` and only/or-later suffixes: ``gpl-3.0+`` becomes ``gpl-3``."""
    return re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower(), count=1)


def terms_of(label: str) -> LicenceCategory:
    """Return the category of a single licence."""
    return CATEGORY_BY_FAMILY.get(_get_family(label), LicenceCategory.UNKNOWN)


def evaluate(text: str) -> ParsedLicence:
    """Evaluate the licence expression at the start of ``text``, ignoring anything after it.

    WITH binds tighter than AND, and AND tighter than OR. OR takes the more permissive operand and AND the
    more restrictive. A linking exception turns copyleft into weak copyleft. Raises ``ValueError`` if the
    expression is malformed.
    """
    labels, stack = set(), []

    def resolve_operand(operand: str | LicenceCategory) -> LicenceCategory:
        if isinstance(operand, LicenceCategory):
            return operand
        labels.add(normalise_identifier(operand))
        return terms_of(normalise_identifier(operand))

    for token in _to_postfix(_tokenize(text.lower())):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "or" else min)(
                    resolve_operand(left), resolve_operand(right)
                )
            )
        elif isinstance(left, LicenceCategory) or isinstance(right, LicenceCategory):
            raise ValueError("WITH joins one licence and one exception")
        else:
            exception_applies = (
                resolve_operand(left) is LicenceCategory.COPYLEFT
                and _get_family(right) in LINKING_EXCEPTIONS
            )
            stack.append(
                LicenceCategory.WEAK_COPYLEFT
                if exception_applies
                else resolve_operand(left)
            )
    category = resolve_operand(stack.pop())
    return ParsedLicence(frozenset(labels), category)


def _get_family(label: str) -> str:
    return re.split(r"-\d", label, maxsplit=1)[0]


def _tokenize(text: str) -> Iterator[str]:
    """Yield tokens until operands and operators stop alternating."""
    pos, depth, expects_operand = 0, 0, True
    while match := _TOKEN_PATTERN.match(text, pos):
        token, pos = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        depth += (token == "(") - (token == ")")
        expects_operand = token == "(" or token in _PRECEDENCE
        yield token
    if expects_operand or depth:
        raise ValueError("the expression breaks off")


def _to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)
