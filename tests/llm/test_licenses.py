"""All license notices and SPDX tags in this module are synthetic test data and do not apply to this file."""

import random
import re
import tracemalloc
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostmetrics.llm import queries
from hostmetrics.llm.licenses.catalog import NOTICES, TERMS, get_license_terms
from hostmetrics.llm.licenses.expressions import parse_expression
from hostmetrics.llm.licenses.scan import (
    LicenseScanner,
    filter_by_license,
    scan_licenses,
)
from tests.llm.corpora import collect_by_id, make_documents, make_random_text
from tests.support import get_physical_plan, values

SPDX_TAG = "SPDX-License-Identifier:"
SCANNER = LicenseScanner()


@pytest.mark.parametrize(
    ("text", "labels", "terms"),
    [
        (
            "Licensed under the Apache License,\n * Version 2.0 (the",
            ["apache-2"],
            "permissive",
        ),
        ("the GNU General Public License, version 3.", ["gpl-3"], "copyleft"),
        (
            "GNU Lesser General Public Licence v2.1 or GPLv2",
            ["gpl-2", "lgpl-2.1"],
            "copyleft",
        ),
        ("creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"], "restricted"),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"], "copyleft"),
        ("Tous droits réservés.", ["all-rights-reserved"], "proprietary"),
        (
            "All rights reserved. Released under the MIT License.",
            ["all-rights-reserved", "mit"],
            "permissive",
        ),
        ("submit license; the MIT licenses; MIT License; license: expired", [], None),
        (f"/* {SPDX_TAG} MIT OR CC-BY-NC-4.0 */", ["cc-by-nc", "mit"], "permissive"),
        (
            f"# {SPDX_TAG} Unlicense OR MIT AND GPL-3.0-only\nOR",
            ["gpl-3", "mit", "unlicense"],
            "public_domain",
        ),
        (
            f"({SPDX_TAG} (Unlicense or MIT) and GPL-3.0+)",
            ["gpl-3", "mit", "unlicense"],
            "copyleft",
        ),
        (
            f"<!--{SPDX_TAG} GPL-2.0-or-later WITH Classpath-exception-2.0-->",
            ["gpl-2"],
            "weak_copyleft",
        ),
        (
            f"{SPDX_TAG} ISC AND Apache-2.0 WITH Commons-Clause",
            ["apache-2", "isc"],
            "restricted",
        ),
        (f"{SPDX_TAG} BSD-3-Clause and so on", ["bsd-3-clause"], "permissive"),
        (
            f"{SPDX_TAG} MIT-0 AND LicenseRef-Ours-1.0",
            ["licenseref-ours-1.0", "mit-0"],
            "unknown",
        ),
        (f"{SPDX_TAG} (MIT OR\nISC)", ["mit"], "unknown"),
        (f"{SPDX_TAG} MIT WITH", ["mit"], "unknown"),
        (f"write {SPDX_TAG} <name>", [], None),
        ('{"license": "(MIT OR Apache-2.0)"}', ["apache-2", "mit"], "permissive"),
        ('license = "GPL-3.0/MIT"', ["gpl-3", "mit"], "permissive"),
        (f"{SPDX_TAG} GPL-3.0 // not MIT", ["gpl-3"], "copyleft"),
        (f"{SPDX_TAG} GPL-3.0 / 2024 and/or later", ["gpl-3"], "copyleft"),
        (f"{SPDX_TAG} GPL-3.0 and/or later", ["gpl-3"], "copyleft"),
        (
            f"{SPDX_TAG} DocumentRef-a-1.2:LicenseRef-b OR MIT",
            ["documentref-a-1.2:licenseref-b", "mit"],
            "permissive",
        ),
        pytest.param(
            f"{SPDX_TAG} {'(MIT AND ' * 9999}MPL-2.0{')' * 9999}",
            ["mit", "mpl-2"],
            "weak_copyleft",
            id="deep",
        ),
    ],
)
def test_scanner_reports_labels_and_terms(text, labels, terms):
    assert SCANNER.report(text.encode())[2:4] == (labels, terms)


def combined(sides: tuple) -> tuple[str, list[set], str]:
    """Combine two expressions into (minimally parenthesized text, license sets that satisfy it, operator)."""
    left, operator, right = sides
    texts = [
        f"({text})" if (inner_operator, operator) == ("OR", "AND") else text
        for text, _, inner_operator in (left, right)
    ]
    choices = (
        left[1] + right[1]
        if operator == "OR"
        else [a | b for a, b in product(left[1], right[1])]
    )
    return f" {operator} ".join(texts), choices, operator


LICENSE_STRATEGY = st.sampled_from(
    ["cc0", "mit", "isc", "mpl-2", "gpl-3", "other", "sspl"]
).map(lambda label: (label, [{label}], ""))
OPERATOR_STRATEGY = st.sampled_from(["AND", "OR"])


@settings(deadline=None, database=None)
@given(
    st.recursive(
        LICENSE_STRATEGY,
        lambda operand: st.tuples(operand, OPERATOR_STRATEGY, operand).map(combined),
        max_leaves=12,
    )
)
def test_expression_resolves_to_least_restrictive_choice(expression):
    text, choices, _ = expression
    restrictiveness = [
        max(TERMS.index(get_license_terms(label)) for label in choice)
        for choice in choices
    ]
    parsed = parse_expression(text)
    assert (parsed.end, set(parsed.labels), parsed.terms) == (
        len(text),
        set.union(*choices),
        TERMS[min(restrictiveness)],
    )
    assert restrictiveness[choices.index(set(parsed.chosen))] == min(restrictiveness)


def test_automaton_matches_naive_phrase_search():
    rng = random.Random(0)
    phrases = [phrase.split() for phrase in NOTICES]
    for _ in range(30):
        words = [
            word
            for phrase in rng.sample(phrases, 8)
            for word in ["é😀", *phrase][rng.randrange(3) :]
        ]
        text = "".join(
            rng.choice([" ", "\n * ", "_", "\0"]) + word.encode().upper().decode()
            for word in words
        )
        expected = {
            (n, " ".join(phrase))
            for phrase in phrases
            for n in range(len(words))
            if words[n : n + len(phrase)] == phrase
        }
        n_words, findings, *_ = SCANNER.report(text.encode())
        assert (n_words, {(finding.word, finding.phrase) for finding in findings}) == (
            len(words),
            expected,
        )
        assert all(
            re.findall(r"[^\W_]+", text[finding.start : finding.end].lower())
            == finding.phrase.split()
            for finding in findings
        )


def test_peak_memory_is_bounded_by_multiple_of_text_size():
    text = ("some plain wörds here " * 100_000 + "GPLv3").encode()
    tracemalloc.start()
    try:
        n_words, [finding], *_ = SCANNER.report(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (n_words, finding.word, finding.start, finding.end) == (
        400_001,
        400_000,
        2_200_000,
        2_200_005,
    )
    assert peak_bytes < 10 * len(text)


def test_scans_and_filters_edge_case_rows_without_shuffle(spark):
    rows = [(1, None), (2, ""), (None, "MIT License"), (3, "CC BY-NC"), (3, "CC BY-NC")]
    docs = make_documents(spark, [*rows, (4, f"{make_random_text(1, 300_000)} GPLv3")])
    assert values(scan_licenses(docs), "n_words", "terms", "score") == [
        *[(0, None, 0)] * 2,
        (2, "permissive", 2 / 7),
        *[(3, "restricted", 6 / 7)] * 2,
        (300_001, "copyleft", 4 / 7),
    ]
    assert values(filter_by_license(docs), "doc_id") == [1, 2, None]
    filtered = filter_by_license(docs, up_to="copyleft", keep_silent=False)
    assert (
        filtered.columns,
        values(filtered, "doc_id"),
        "Exchange" in get_physical_plan(filtered),
    ) == (docs.columns, [None, 4], False)
    assert values(scan_licenses(docs, {"By, NC": "ours"}), "labels") == [
        [],
        [],
        [],
        ["ours"],
        ["ours"],
        [],
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_report_counts_base_notices_nested_in_longer_notices(spark, tmp_path):
    texts = {1: "x CC BY-NC-SA, cc by nc. Under the MIT license GPLv3", 2: None}
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.license_findings(spark, str(tmp_path))
    assert collect_by_id(
        report, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"
    ) == {
        1: (13, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,gpl-3,mit"),
        2: (0, 0, None, None, "", ""),
    }
