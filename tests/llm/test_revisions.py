import pytest
from pyspark.sql import functions as F

from hostmetrics.llm.revisions import compare_with_edited, compare_with_next
from tests.llm.corpora import collect_by_id, make_documents, make_random_text
from tests.llm.test_fingerprints import reference_containment
from tests.support import get_physical_plan


def test_compares_each_document_with_next_lower_id_and_edited_text(spark):
    words = make_random_text(0, 4000).split()
    texts = {n**3 - 500: " ".join(words[40 * n : 44 * n]) for n in range(90)}
    texts |= {
        1: None,
        2: "",
        3: "é😀 ab",
        4: "é😀\tAB",
        5: "other",
        2**63 - 2: make_random_text(99, 100_000),
        2**63 - 1: "x",
    }
    paired_df = compare_with_next(
        make_documents(spark, [*texts.items(), (3, texts[3]), (None, "")])
    )
    assert get_physical_plan(paired_df).count("ArrowEvalPython") == 1
    ids, expected = sorted(texts), {None: ("", 0, 1)}
    for doc_id, next_id in zip(ids, [ids[-1], *ids]):
        text, next_text = texts[doc_id] or "", texts[next_id] or ""
        expected[doc_id] = next_text, *(
            pytest.approx(reference_containment(text, other))
            for other in (next_text, text[:999])
        )
    compared_df = compare_with_edited(
        paired_df.withColumn("edited_text", F.substring("text", 1, 999))
    )
    assert (
        collect_by_id(compared_df, "next_text", "near_next", "near_edited") == expected
    )
    assert (expected[4][1], expected[5][1]) == (1, 0)


def test_single_document_pairs_with_itself_and_empty_input_returns_no_rows(spark):
    assert collect_by_id(
        compare_with_next(make_documents(spark, {5: "a"})), "next_text", "near_next"
    ) == {5: ("a", 1)}
    assert compare_with_next(make_documents(spark, {})).collect() == []
