"""Scan documents for license notices and identifier tags.

A single Aho-Corasick automaton matches all notice phrases and tag names. It runs on normalized text, so matching
ignores case, punctuation, line breaks and comment markers. A tag's value is parsed from the original text as a license
expression. Each document is scanned independently, in one pass and without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_values
from hostmetrics.llm.corpus import encode_utf8
from hostmetrics.llm.licenses.catalog import (
    ALL_RIGHTS_RESERVED,
    NOTICES,
    TERMS,
    get_license_terms,
)
from hostmetrics.llm.licenses.expressions import parse_expression

_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()
# Maps each tag name to whether it unambiguously introduces a license expression. The short names are package manifest
# keys, but also occur in ordinary prose.
_TAGS = {
    "spdx license identifier": True,
    "license expression": True,
    "license": False,
    "licence": False,
}
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")

_FINDING_SCHEMA = """kind string, phrase string, word long, start long, end long, labels array<string>, chosen array<string>,
    terms string, is_superseded boolean"""
_REPORT_SCHEMA = f"n_words long, findings array<struct<{_FINDING_SCHEMA}>>, labels array<string>, terms string, score double"


class Finding(NamedTuple):
    """A matched ``notice`` or ``tag``. Word indices and code point offsets are zero-based, and ``end`` is exclusive.

    A finding contained in a longer one, such as "CC BY" in "CC BY-NC", is superseded and doesn't affect classification.
    """

    kind: str
    phrase: str
    word: int
    start: int
    end: int
    labels: list[str]
    chosen: list[str]
    terms: str
    is_superseded: bool = False


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, ``labels``, ``terms`` and ``score`` for each input row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. ``notices`` maps phrases to
    labels. Each document gets the sorted labels of its findings and their most restrictive terms (see ``TERMS``). "All
    rights reserved" determines the terms only if no license is granted, since it is boilerplate in license headers.
    The score is the rank of the terms in ``TERMS``, normalized to (0, 1].

    Documents without findings, including those with null or empty text, get null terms and a score of 0. Long texts
    are not truncated. Findings with the same start are ordered longest first. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _build_report_column(notices).alias("report")).select(
        "doc_id", "report.*"
    )


def filter_by_license(
    docs: DataFrame,
    up_to: str = "permissive",
    keep_silent: bool = True,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Keep rows whose license terms are no more restrictive than ``up_to``, preserving all columns.

    Rows with no detected license are kept only if ``keep_silent`` is true.
    """
    is_allowed = _build_report_column(notices)["terms"].isin(
        *TERMS[: TERMS.index(up_to) + 1]
    )
    return docs.where(F.coalesce(is_allowed, F.lit(keep_silent)))


def _build_report_column(notices: Mapping[str, str]) -> Column:
    return map_values(
        encode_utf8(F.make_valid_utf8("text")),
        LicenseScanner(notices).report,
        f"struct<{_REPORT_SCHEMA}>",
    )


class LicenseScanner:
    def __init__(self, notices: Mapping[str, str] = NOTICES):
        self._labels = {
            " ".join(_words(phrase)): label for phrase, label in notices.items()
        }
        if "" in self._labels:
            raise ValueError("a notice needs at least one word")

    def report(
        self, text: bytes
    ) -> tuple[int, list[Finding], list[str], str | None, float]:
        normalized = _normalize_text(text)
        findings = list(_mark_superseded(self._findings(text, normalized)))
        active_findings = [finding for finding in findings if not finding.is_superseded]
        grants = [
            finding
            for finding in active_findings
            if finding.labels != [ALL_RIGHTS_RESERVED]
        ]
        terms = max(
            (finding.terms for finding in grants or active_findings),
            key=TERMS.index,
            default=None,
        )
        score = (TERMS.index(terms) + 1) / len(TERMS) if terms else 0.0
        labels = sorted(
            {label for finding in active_findings for label in finding.labels}
        )
        return normalized.count(" ") - 1, findings, labels, terms, score

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in (*self._labels, *_TAGS):
            normalized = _normalize_text(phrase.encode())
            automaton.add_word(normalized, (len(normalized), phrase))
        automaton.make_automaton()
        return automaton

    def _findings(self, data: bytes, normalized: str) -> Iterator[Finding]:
        matches = sorted(
            (end_index + 1 - length, phrase)
            for end_index, (length, phrase) in self._automaton.iter(normalized)
        )
        if not matches:
            return
        text = data.decode()
        spans = _word_spans(data)
        word_index = 0
        prev_position = 0
        for position, phrase in matches:
            word_index = word_index + normalized.count(" ", prev_position, position)
            prev_position = position
            start = spans.item(word_index, 0)
            end = spans.item(word_index + phrase.count(" "), 1)
            if label := self._labels.get(phrase):
                yield Finding(
                    "notice",
                    phrase,
                    word_index,
                    start,
                    end,
                    [label],
                    [label],
                    get_license_terms(label),
                )
            if phrase in _TAGS and (separator := _TAG_SEPARATOR.match(text, end)):
                expression = parse_expression(text, separator.end())
                if any(
                    _TAGS[phrase] or get_license_terms(label) != "unknown"
                    for label in expression.labels
                ):
                    yield Finding("tag", phrase, word_index, start, *expression)


def _words(phrase: str) -> list[str]:
    return [
        word.decode()
        for word in phrase.encode().translate(_NORMALIZATION_TABLE).split()
    ]


def _normalize_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)


def _normalize_text(text: bytes) -> str:
    """Normalize text to words surrounded by single spaces, so that phrases match only on word boundaries."""
    normalized = _normalize_bytes(text)
    in_word = normalized != ord(" ")
    return " " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes().decode("latin-1")


def _word_spans(text: bytes) -> np.ndarray:
    """Return each word's start and end offsets in code points, by excluding UTF-8 continuation bytes from the count."""
    boundaries = np.flatnonzero(np.diff(_normalize_bytes(text) != ord(" ")))
    boundaries -= np.flatnonzero(
        np.frombuffer(text, np.uint8) >> 6 == 0b10
    ).searchsorted(boundaries)
    return boundaries.reshape(-1, 2)


def _mark_superseded(findings: Iterator[Finding]) -> Iterator[Finding]:
    max_end = 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        yield finding._replace(is_superseded=finding.end <= max_end)
        max_end = max(max_end, finding.end)
