from collections import Counter

import pytest

import corpus_pipeline
from hostmetrics.llm.corpus import load_corpus_table
from hostmetrics.sources.scratch import materialize
from tests.llm.corpora import mutate_text, make_good_text, junk, make_documents
from tests.support import make_table, values


def test_each_stage_transforms_documents_and_handles_edge_cases(spark, tmp_path):
    item = make_good_text(0, 30)
    example_ids = range(100, 200)
    labels = make_table(
        spark, [(n, int(n % 4 > 0)) for n in example_ids], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    make_table(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    # The password is a dummy test value.
    rows = [
        (1, make_good_text(1)),
        (2, mutate_text(make_good_text(1), 0, 1)),
        (3, junk(3)),
        (4, f"{make_good_text(4)} {item}"),
    ]
    rows += [
        (5, f"password=made-up {make_good_text(5)}"),
        (6, make_good_text(6)),
        (6, make_good_text(6)),
        (None, make_good_text(8)),
        (7, make_good_text(7), None),
    ]
    rows += [
        (10, None, "zoo"),
        (11, "", "zoo"),
        (12, make_good_text(12, 100_000), "zoo"),
    ]
    rows += [
        (n, make_good_text(n, n - 50) + " a=b." * (n % 2) if n % 4 else junk(n), "zoo")
        for n in example_ids
    ]
    docs = make_documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs = result
        id_counts_by_stage.append(
            Counter(values(docs.where("NOT source <=> 'zoo'"), "doc_id"))
        )
    clean_ids = [1, 5, 6, None, 7]
    assert id_counts_by_stage == [
        Counter(clean_ids + extra_ids)
        for extra_ids in ([2, 4, 6], [4], [], [], clean_ids)
    ]
    masked = f"password=[SECRET] {make_good_text(5)}"
    assert set(values(docs.where("doc_id = 5"), "text", "n_chars")) == {
        (masked, len(masked))
    }


@pytest.mark.parametrize("label_of_empty", [0, 1])
def test_quality_filter_follows_labels_for_empty_texts_and_scores_long_texts_in_full(
    spark, tmp_path, label_of_empty
):
    texts = {
        n: make_good_text(n, 20 * n - 1950) if n % 4 else junk(n)
        for n in range(100, 200)
    }
    labels = [(n, int(n % 4 > 0)) for n in texts] + [
        (n, label_of_empty) for n in range(200, 220)
    ]
    make_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts |= dict.fromkeys(range(200, 220), "") | {
        1: None,
        2: "",
        3: make_good_text(3, 20_000),
        4: make_good_text(4, 999) + junk(4) * 2000,
    }
    filtered = corpus_pipeline.filter_quality(
        spark, make_documents(spark, texts), str(tmp_path)
    )
    assert sorted(values(filtered.where("doc_id < 100"), "doc_id")) == [
        1,
        2,
    ] * label_of_empty + [3]


def test_downstream_stages_handle_null_empty_and_very_long_texts(spark, tmp_path):
    item = make_good_text(0, 30)
    long_text = make_good_text(1, 100_000)
    make_table(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    # The password is a dummy test value.
    texts = [
        None,
        None,
        "",
        "",
        f"{long_text} password=made-up",
        long_text,
        f"{make_good_text(2, 100_000)} {item}",
    ]
    docs = make_documents(spark, dict(enumerate(texts)))
    blank_rows = list(enumerate(texts[:4]))
    masked = (4, f"{long_text} password=[SECRET]")
    columns = docs.columns
    results = []
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        results.append(sorted(values(docs, "doc_id", "text")))
    assert results[:3] == [
        [*blank_rows, (4, texts[4]), (6, texts[6])],
        [*blank_rows, (4, texts[4])],
        [*blank_rows, masked],
    ]
    assert results[3] in ([*blank_rows, masked], [*blank_rows, masked, masked])


def test_pipeline_runs_on_empty_tables(spark, data_dirs, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        load_corpus_table(spark, data_dirs["fleet"], table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed.count(), mixed.dtypes) == (
        0,
        load_corpus_table(spark, str(tmp_path), "documents").dtypes,
    )
