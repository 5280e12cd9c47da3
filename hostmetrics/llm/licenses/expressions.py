"""Shunting-yard parser for license expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from itertools import zip_longest
from typing import NamedTuple

from hostmetrics.llm.licenses.catalog import TERMS, get_license_label, get_license_terms

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_NAME = "[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*"
_TOKEN = re.compile(rf"[ \t]*([()/]|(?:DocumentRef-{_NAME}:)?{_NAME}\+?)")
# Linking exceptions let other code use a copyleft work freely. The Commons Clause forbids selling the work.
_LINKING_EXCEPTION = re.compile(
    "autoconf|bison|classpath|font|gcc|libtool|linking|llvm|syscall"
)
_COMMONS_CLAUSE = "commons-clause"


class LicenseExpression(NamedTuple):
    """A parsed expression: its end offset, all labels, and the labels and terms of its least restrictive option."""

    end: int
    labels: list[str]
    chosen: list[str]
    terms: str


def parse_expression(text: str, position: int = 0) -> LicenseExpression:
    """Parse the expression at ``position``, stopping at the first token that cannot continue it.

    An incomplete expression (trailing operator or unclosed parenthesis) has unknown terms. A slash before a known
    license is treated as OR, as in older package manifests.
    """
    postfix, end, is_complete = _to_postfix(text, position)
    operands = (
        token
        for token, next_token in zip_longest(postfix, postfix[1:])
        if next_token != "WITH"
    )
    labels = sorted(
        {get_license_label(token) for token in operands if token not in _PRECEDENCE}
    )
    terms, chosen = _evaluate(postfix) if is_complete else ("unknown", labels)
    return LicenseExpression(end, labels, sorted(set(chosen)), terms)


def _to_postfix(text: str, position: int) -> tuple[list[str], int, bool]:
    output = []
    operator_stack = []
    depth = 0
    needs_operand = True
    while match := _TOKEN.match(text, position):
        token = match[1]
        operator = match[1].upper().replace("/", "OR")
        if needs_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif needs_operand and token != ")" and operator not in _PRECEDENCE:
            output.append(token)
            needs_operand = False
        elif not needs_operand and token == ")" and depth:
            output += iter(operator_stack.pop, "(")
            depth -= 1
        elif (
            not needs_operand
            and operator in _PRECEDENCE
            and (token == operator or _operand_follows(match))
        ):
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(operator)
            needs_operand = True
        else:
            break
        position = match.end()
    is_complete = not needs_operand and not depth
    return output + operator_stack[::-1] * is_complete, position, is_complete


def _operand_follows(operator_match: re.Match) -> bool:
    """Return whether an operand follows. A lowercase "and" may instead start prose, and a slash may start a comment."""
    if not (match := _TOKEN.match(operator_match.string, operator_match.end())):
        return False
    return get_license_terms(match[1]) != "unknown" or not (
        match[1].isalpha() or "/" in (operator_match[1], match[1])
    )


def _evaluate(postfix: list[str]) -> tuple[str, list[str]]:
    """Evaluate a postfix expression and return its terms and chosen labels.

    OR picks the less restrictive operand (the left on a tie), AND requires both, and WITH applies an exception.
    """
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((get_license_terms(token), [get_license_label(token)]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "OR":
            stack.append(min(left, right, key=lambda operand: TERMS.index(operand[0])))
        elif token == "AND":
            shorter_labels, merged_labels = sorted((left[1], right[1]), key=len)
            merged_labels += shorter_labels
            stack.append((max(left[0], right[0], key=TERMS.index), merged_labels))
        else:
            stack.append((_apply_exception(left[0], right[1][0]), left[1]))
    return stack[0]


def _apply_exception(terms: str, exception: str) -> str:
    if _COMMONS_CLAUSE in exception:
        return max(terms, "restricted", key=TERMS.index)
    return (
        "weak_copyleft"
        if terms == "copyleft" and _LINKING_EXCEPTION.search(exception)
        else terms
    )
