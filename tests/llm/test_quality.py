from math import exp, log
from statistics import mean
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from reelsync.llm import byte_network, quality, queries
from reelsync.llm.corpus import DOCUMENTS, LABELS
from reelsync.sources.tables import read_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_ordered_by_id,
    generate_text,
    texts,
    add_conflicting_columns,
)
from tests.support import write_tables


@pytest.fixture(scope="module")
def network() -> byte_network.Network:
    rng = np.random.default_rng(1)
    untrained = byte_network.init_network(rng, 0)
    return byte_network.Network(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in untrained)
    )


def compute_reference_score(network: byte_network.Network, text: str) -> float:
    byte_values, chunk_activations = list(text.encode()), []
    last_chunk_start = max(len(byte_values) - byte_network.CHUNK_BYTES, 0)
    byte_values += [byte_network.PADDING] * byte_network.CHUNK_BYTES
    for chunk_start in [
        *range(0, last_chunk_start, byte_network.HOP_BYTES),
        last_chunk_start,
    ]:
        window_starts = range(
            chunk_start, chunk_start + byte_network.HOP_BYTES, byte_network.STRIDE
        )
        windows = [
            network.embeddings[
                byte_values[start : start + byte_network.FILTER_BYTES]
            ].ravel()
            for start in window_starts
        ]
        spans = (
            windows[: byte_network.WINDOWS_PER_SPAN],
            windows[byte_network.WINDOWS_PER_SPAN :],
        )
        span_maxima = [
            [max(window @ weights for window in span) for span in spans]
            for weights in network.filters
        ]
        variation = (
            mean(abs(first - second) for first, second in span_maxima)
            + byte_network.LEAST_VARIETY
        )
        features = [
            max(max(maxima) + bias, 0)
            for maxima, bias in zip(span_maxima, network.filter_bias, strict=True)
        ]
        features.append(
            byte_network.VARIETY_WEIGHT * log(variation / byte_network.TYPICAL_VARIETY)
        )
        chunk_activations.append(
            [
                max(features @ unit_weights + bias, 0)
                for unit_weights, bias in zip(network.traits.T, network.trait_bias)
            ]
        )
    pooled = [
        pool(map(float, unit_activations))
        for pool in (mean, max)
        for unit_activations in zip(*chunk_activations)
    ]
    return 1 / (1 + exp(-(pooled @ network.output + network.output_bias[0])))


@pytest.fixture(params=[3, byte_network.CHUNKS_AT_ONCE])
def any_grouping(request, monkeypatch):
    monkeypatch.setattr(byte_network, "CHUNKS_AT_ONCE", request.param)


def test_scores_match_reference_implementation(network, any_grouping):
    values = ["", "é", "x" * 102, "y" * 102 + "!", generate_text(1, 1_000)]
    expected = [compute_reference_score(network, text) for text in values]
    assert byte_network.predict_proba(network, pa.array(values)) == pytest.approx(
        expected, abs=1e-9
    )


def test_gradients_match_finite_differences(network, any_grouping):
    batch = pa.array(
        [
            generate_text(1, 150),
            "",
            "SHORT!!",
            generate_text(2, 60).upper(),
            "tie " * 200,
            "?",
        ]
    )
    targets = np.array([1, 0, 0, 1, 0, 1])

    def compute_loss(perturbed_network: byte_network.Network) -> float:
        scores = byte_network.predict_proba(perturbed_network, batch)
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    rng = np.random.default_rng(2)
    for name, gradient in (
        byte_network.compute_gradients(network, batch, targets)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_score_depends_on_entire_text_but_not_on_other_texts_in_batch(network):
    offsets = (0, len(LONG_TEXT) // 2, len(LONG_TEXT) - len(punctuation))
    variants = [
        LONG_TEXT,
        *(
            LONG_TEXT[:offset] + punctuation + LONG_TEXT[offset + len(punctuation) :]
            for offset in offsets
        ),
    ]
    scores = byte_network.predict_proba(network, pa.array(variants))
    assert len(set(scores.round(13))) == 4
    assert byte_network.predict_proba(network, pa.array(["x", variants[2]]))[
        1
    ] == pytest.approx(scores[2], abs=1e-12)


def test_sample_respects_row_and_byte_limits_and_excludes_invalid_labels(spark):
    docs = texts(spark, [f"{i:010d}" for i in range(100)])
    invalid_labels = [
        (0, 0, None),
        (1, None, None),
        (2, 7, None),
        (None, 1, None),
        (500, 1, None),
    ]
    labels = spark.createDataFrame(
        [*((doc_id, 1, 0) for doc_id in (0, 3, *range(3, 100))), *invalid_labels],
        LABELS.schema,
    )

    def collect_sampled_ids(max_rows: int, max_bytes: int) -> list[int]:
        duplicated_df = docs.unionByName(docs)
        sample = quality._sample_training_data(
            duplicated_df,
            quality._get_consistent_labels(duplicated_df, labels),
            max_rows,
            max_bytes,
            seed=0,
        )
        return sorted(int(row.text) for row in sample.collect())

    assert collect_sampled_ids(1_000, 10_000) == list(range(3, 100))
    assert len(collect_sampled_ids(30, 10_000)) == 30
    assert len(collect_sampled_ids(1_000, 205)) == 20


def test_sample_retains_minority_class_despite_imbalance_and_unmatched_labels(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(50_000).selectExpr(
        "id AS doc_id", "int(id BETWEEN 3 AND 9999) AS quality"
    )
    sample = quality._sample_training_data(
        docs, quality._get_consistent_labels(docs, labels), 20, 10_000, seed=0
    )
    assert sorted(row.quality for row in sample.collect()) == [0] * 3 + [1] * 17


def test_learns_to_detect_spam_at_end_of_long_texts(spark):
    # The spam text is synthetic test data.
    docs = texts(
        spark,
        (
            generate_text(i, 12_000) + " BUY NOW!!! $$$" * 10 * (i % 2)
            for i in range(40)
        ),
    )
    labels = spark.range(20).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    model = quality.train_quality_model(docs, labels)
    assert (
        collect_ordered_by_id(quality.with_quality(docs, model), "predicted")
        == [1, 0] * 20
    )


def test_class_of_large_texts_is_learned_or_raises_when_over_byte_limit(spark):
    docs = texts(
        spark,
        (
            generate_text(i, 1_500).upper() if i < 3 else generate_text(i, 50)
            for i in range(100)
        ),
    )
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id >= 3) AS quality")
    model = quality.train_quality_model(docs, labels, max_bytes=30_000, steps=40)
    assert (
        collect_ordered_by_id(quality.with_quality(docs, model), "predicted")
        == [0] * 3 + [1] * 97
    )
    with pytest.raises(ValueError, match="no room"):
        quality.train_quality_model(docs, labels, max_bytes=10_000)


def test_class_prior_uses_all_labels_instead_of_sample(spark):
    docs = spark.range(1_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id >= 100) AS quality"
    )
    untrained = quality.train_quality_model(docs, docs, max_rows=20, steps=0)
    assert byte_network.predict_proba(
        untrained, pa.array(["any text"])
    ) == pytest.approx([0.9])


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1), ([(1, 1, 0)], 1), ([(1, 0, 0)], 0)],
    ids=["none", "good", "bad"],
)
def test_single_class_or_empty_labels_produce_constant_score(spark, marks, score):
    docs = texts(spark, ["one", "two", None])
    model = quality.train_quality_model(
        docs, spark.createDataFrame(marks, LABELS.schema)
    )
    assert (
        collect_ordered_by_id(quality.with_quality(docs, model), "score") == [score] * 3
    )


def test_trains_on_and_filters_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id in (1, 2, 6)), None) for doc_id in range(8)], LABELS.schema
    )
    filtered_df = quality.drop_low_quality(
        docs, quality.train_quality_model(docs, labels, steps=40)
    )
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.select("doc_id", "score").collect()) == [
        (doc_id, "own") for doc_id in (1, 1, 2, 6)
    ]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, LABELS), "doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    tables = {
        DOCUMENTS: [
            (doc_id, generate_text(doc_id, 9), None, None, None) for doc_id in range(12)
        ],
        LABELS: [
            (doc_id, int(crc32(str(doc_id).encode()) % 4 != 2), 0)
            for doc_id in range(12)
        ],
    }
    assert set(
        collect_ordered_by_id(
            queries.quality_scores(spark, write_tables(tmp_path, tables)), "score"
        )
    ) == {1}
