"""Test the pipeline stages on a synthetic corpus with injected low-quality documents and duplicates."""

from collections import Counter
from pathlib import Path
from statistics import mean
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from reelsync.llm.corpus import DOCUMENTS, LABELS
from reelsync.sources.scratch import materialise
from reelsync.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records, write_tables

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 90) for doc_id in range(200)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
}
EXACT_DUPLICATES = {300: CLEAN_TEXTS[0], 301: CLEAN_TEXTS[0], 302: CLEAN_TEXTS[1]}
NEAR_DUPLICATES = {
    400: CLEAN_TEXTS[2] + " and more",
    401: "Before " + CLEAN_TEXTS[2],
    402: CLEAN_TEXTS[0] + " too",
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | EXACT_DUPLICATES | NEAR_DUPLICATES


def collect_stage_results(spark, docs, data_dir: str) -> dict[str, list[dict]]:
    results, input_columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialise(stage(spark, docs, data_dir))
        results[name] = collect_records(docs)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


@pytest.fixture
def empty_corpus(tmp_path) -> str:
    return write_tables(tmp_path, {DOCUMENTS: [], LABELS: []})


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, tokenizer):
    tables = {
        DOCUMENTS: [
            (doc_id, text, "aa", "web" if doc_id % 10 else "books", len(text))
            for doc_id, text in TEXTS.items()
        ],
        LABELS: [
            (doc_id, int(doc_id in CLEAN_TEXTS), 0) for doc_id in range(0, 240, 2)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    results = collect_stage_results(
        spark, read_table(spark, data_dir, DOCUMENTS), data_dir
    )
    high_quality_ids = TEXTS.keys() - LOW_QUALITY_TEXTS.keys()
    assert ids(results["quality"]) == Counter(high_quality_ids)
    assert ids(results["exact_dedup"]) == Counter(high_quality_ids - {0, 1, 300})
    assert ids(results["near_dedup"]) == Counter(
        high_quality_ids - {0, 1, 300, *NEAR_DUPLICATES}
    )
    assert (
        set(ids(results["mix"])) < set(ids(results["near_dedup"]))
        and max(ids(results["mix"]).values()) > 1
    )
    assert mean(row["source"] == "books" for row in results["mix"]) == pytest.approx(
        0.25, abs=0.08
    )
    assert ids(results["tokenise"]) == ids(results["mix"])
    assert all(
        tokenizer.encoding.value.decode(row["token_ids"]) == TEXTS[row["doc_id"]]
        for row in results["tokenise"]
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, empty_corpus):
    results = collect_stage_results(
        spark, add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), empty_corpus
    )
    assert ids(results["quality"]) == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert (
        ids(results["exact_dedup"])
        == ids(results["near_dedup"])
        == Counter([2, 4, 5, 6, 7, 7, None])
    )
    assert ids(results["tokenise"]) == ids(results["mix"]) != Counter()
    assert {
        (row["score"], row["copy"], row["kept"]) for row in results["tokenise"]
    } == {("own",) * 3}


def test_handles_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "token_ids",
        "n_tokens",
    ]


def test_deletes_intermediate_outputs(spark, empty_corpus, monkeypatch):
    input_paths = []

    def record_input_path(_spark, docs, _data_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input_path)] * 3)
    record_input_path(spark, corpus_pipeline.run(spark, empty_corpus), empty_corpus)
    assert [path.exists() for path in input_paths] == [True, False, False, True]
