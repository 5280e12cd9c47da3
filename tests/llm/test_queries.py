"""Tests for the named queries and the pipeline against the sample tables."""

import html
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from hostmetrics.definitions import build_sql_query
from hostmetrics.llm import queries
from hostmetrics.llm.text_statistics import _statistics
from tests.llm.corpora import collect_by_id, make_documents
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_warc import PAGES_SCHEMA, digest
from tests.support import assert_same_rows, make_table, values


@pytest.fixture(scope="module")
def folder(data_dirs) -> str:
    return data_dirs["fleet"]


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def run_reference_query(data_dir: str, query_name: str):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(build_sql_query(query_name)).to_arrow_table()


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_components, queries.copied_passages, queries.collocations],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_reference_query(folder, query.__name__))


def test_license_findings_match_common_notices_sql(spark, folder):
    expected = run_reference_query(folder, "common_notices")
    report = queries.license_findings(spark, folder).toArrow()
    assert_same_rows(report.select(expected.column_names), expected)
    assert {"gpl-3", "all-rights-reserved"} < set(report["labels"].to_pylist())


def test_archived_pages_match_reference_payload_deduplication(spark, folder, tmp_path):
    pages = column(folder, "pages", "html")
    pages |= {
        page_id * (-1) ** page_id * 1000: page
        for page_id, page in pages.items()
        if page_id % 3
    }
    rows = [(page_id, "u", page) for page_id, page in pages.items()]
    make_table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    canonical_ids = {page: page_id for page_id, page in sorted(pages.items())}
    records_df = queries.archived_pages(spark, str(tmp_path))
    record_info = {
        n: (
            ("response", None)
            if canonical_ids[page] == n
            else ("revisit", canonical_ids[page])
        )
        for n, page in pages.items()
    }
    expected = {
        n: (len(page.encode()), digest(page), *record_info[n])
        for n, page in pages.items()
    }
    assert collect_by_id(records_df, *records_df.columns[1:]) == expected


def bisect_increasing(func, target: float, low: float, high: float) -> float:
    for _ in range(200):
        low, high = (
            ((low + high) / 2, high)
            if func((low + high) / 2) < target
            else (low, (low + high) / 2)
        )
    return high


def test_source_mix_targets_and_rates_match_bisection(spark, folder):
    texts = column(folder, "documents", "text")
    ids_by_source = defaultdict(list)
    for doc_id, source in column(folder, "documents", "source").items():
        ids_by_source[source].append(doc_id)
    sizes = {
        source: np.array(
            [len(texts[n].encode().split()) for n in ids_by_source[source]]
        )
        for source in sorted(ids_by_source)
    }
    totals = np.array([word_counts.sum() for word_counts in sizes.values()])
    weights = np.resize([5, 2, 1], len(sizes))
    scale = bisect_increasing(
        lambda x: np.minimum(x * weights, 2 * totals).sum(),
        1.5 * totals.sum(),
        0,
        totals.sum(),
    )
    mix = collect_by_id(
        queries.source_mix(spark, folder),
        "size",
        "source_size",
        "target",
        "rate",
        "taken",
    )
    for (source, word_counts), target in zip(
        sizes.items(), np.minimum(scale * weights, 2 * totals)
    ):

        def compute_rates(tilt: float) -> np.ndarray:
            return np.exp(np.minimum(tilt * word_counts, np.log(2)))

        expected = compute_rates(
            bisect_increasing(
                lambda tilt: compute_rates(tilt) @ word_counts, target, -10, 10
            )
        )
        size, source_size, actual_target, rate, sampled_words = np.array(
            [mix[n] for n in ids_by_source[source]]
        ).T
        assert (
            (size == word_counts).all()
            and set(source_size) == {word_counts.sum()}
            and actual_target == pytest.approx(target)
        )
        assert (
            rate == pytest.approx(expected, abs=1e-3)
            and (abs(sampled_words - expected * word_counts) <= word_counts).all()
        )
        assert sampled_words.sum() == pytest.approx(target, rel=0.01)


def test_quality_scores_match_leave_one_out_refitting(spark, folder):
    texts = column(folder, "documents", "text")
    labels = column(folder, "labels", "quality")
    statistics = np.array([_statistics(text.encode()) for text in texts.values()])
    train_mask = np.array(
        [n in labels and zlib.crc32(str(n).encode()) % 5 != 0 for n in texts]
    )
    train_stats = statistics[train_mask]
    y = np.array([labels.get(n, 0) for n in texts])[train_mask]
    standardized = (statistics - train_stats.mean(axis=0)) / np.where(
        train_stats.std(axis=0) > 1e-9, train_stats.std(axis=0), 1
    )
    angles = (
        standardized
        @ np.random.default_rng(0).standard_normal((train_stats.shape[1], 128))
        / 8
    )
    features = np.hstack([np.cos(angles), np.sin(angles)]) / 128**0.5
    train_features = features[train_mask]

    def fit(rows: np.ndarray) -> np.ndarray:
        """Fit ridge regression weights using the conjugate gradient method."""
        design_matrix = train_features[rows]
        weights = np.zeros(256)
        residual = direction = design_matrix.T @ (y[rows] - y.mean())
        while (residual_norm_sq := residual @ residual) > 1e-22:
            matvec = design_matrix.T @ (design_matrix @ direction) + 0.03 * direction
            step = residual_norm_sq / (direction @ matvec)
            weights = weights + step * direction
            residual = residual - step * matvec
            direction = residual + residual @ residual / residual_norm_sq * direction
        return weights

    indices = np.arange(len(y))
    loo_scores = (
        np.array([y.mean() + train_features[n] @ fit(indices != n) for n in indices])
        .clip(-1, 2)
        .round(3)
    )
    thresholds = np.unique(loo_scores)
    cum_counts, cum_positives = (
        np.append(
            0, [weight[loo_scores <= threshold].sum() for threshold in thresholds]
        )
        for weight in (y**0, y)
    )
    isotonic_curve = [
        max(
            (
                (cum_positives[n + 1 :] - cum_positives[start])
                / (cum_counts[n + 1 :] - cum_counts[start])
            ).min()
            for start in range(n + 1)
        )
        for n in range(len(thresholds))
    ]
    expected = dict(
        zip(
            texts,
            np.interp(y.mean() + features @ fit(indices), thresholds, isotonic_curve),
        )
    )
    assert collect_by_id(
        queries.quality_scores(spark, folder), "score"
    ) == pytest.approx(expected, abs=1e-3)


def test_secret_findings_match_reference_regexes(spark, folder):
    patterns = {
        "assign": (
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }

    def find_secrets(text: str) -> tuple:
        matches = (
            (kind, match)
            for kind, (pattern, _) in patterns.items()
            for match in re.finditer(pattern, text)
        )
        spans = [
            (kind, *match.span())
            for kind, match in matches
            if len(match[1]) >= patterns[kind][1]
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(serialized.count(kind) for kind in patterns),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    findings_df = queries.secret_findings(spark, folder)
    texts = column(folder, "documents", "text")
    assert collect_by_id(findings_df, *findings_df.columns[1:]) == {
        doc_id: find_secrets(text) for doc_id, text in texts.items()
    }


def test_repeated_bytes_match_brute_force(spark, folder):
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected = {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, (
            retained_bytes,
            n_bytes,
            n_removed,
            spans,
        ) in brute_force_remove_repeats(texts, 100, within_documents=True).items()
    }
    assert (
        collect_by_id(
            queries.repeated_bytes(spark, folder),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_main_texts_match_article_elements(spark, folder):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>.*</article>", page, re.DOTALL)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column(folder, "pages", "html").items()
    }
    assert collect_by_id(queries.main_texts(spark, folder), "text") == expected


def test_finds_all_quoted_benchmark_items(spark, folder):
    texts = column(folder, "documents", "text")
    items = column(folder, "benchmark", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item.lower() in text.lower()
    }
    assert (
        expected
        and set(values(queries.benchmark_leaks(spark, folder), "doc_id", "item_id"))
        == expected
    )


def test_quality_predictions_are_accurate_on_held_out_labels(spark, folder):
    labels = column(folder, "labels", "quality")
    predictions = collect_by_id(
        queries.quality_scores(spark, folder), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, (held_out, _) in predictions.items()
    )
    is_correct = [
        predicted == labels[n]
        for n, (held_out, predicted) in predictions.items()
        if held_out and n in labels
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_secret_findings_include_spans_and_digest(spark, tmp_path):
    # Fake token for testing.
    make_documents(spark, {1: 'token = "' + "ab12" * 6 + '"', 2: None}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "assign:0:33,hex:9:33"
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert collect_by_id(
        findings_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == {
        1: (1, 0, 1, sha256(expected_spans.encode()).hexdigest(), expected_spans),
        2: (0, 0, 0, sha256().hexdigest(), ""),
    }


def test_assignment_span_starts_at_key_but_detection_depends_on_value(spark, tmp_path):
    # Fake credentials for testing.
    texts = {
        1: "😀 API_Key': 'AKIA" + "MADEUP00" * 2,
        2: "password = 12345",
        3: "0" * 23 + "apikey=123456",
    }
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert collect_by_id(findings_df, "spans") == {
        1: "assign:2:33,access:13:33",
        2: "",
        3: "hex:0:24,assign:23:36",
    }
