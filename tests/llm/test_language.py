from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from reelsync.llm import queries
from reelsync.llm.context_tree import iter_longest_ngrams
from reelsync.llm.corpus import DOCUMENTS
from reelsync.llm.language import code_lengths, train_language_model, with_language
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    collect_ordered_by_id,
    generate_text,
    texts,
)
from tests.support import write_tables

OTHER_SYLLABLES = ("zü", "ch", "ark", "ö", "pf", "wy", "ta")
TRAINING_TEXTS = {
    "aa": [generate_text(1, 200), "a", generate_text(2, 50), generate_text(2, 50)],
    "bb": [generate_text(3, 200, OTHER_SYLLABLES)],
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (0, text, lang, None, None)
        for lang, values in TRAINING_TEXTS.items()
        for text in values
    ]
    return documents(
        spark, [*rows, (0, "unlabelled", None, None, None), (0, None, "cc", None, None)]
    )


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    suffix_counts = Counter()
    for example in map(str.encode, training_texts):
        for pos, byte in enumerate(example):
            for size in range(min(pos, order) + 1):
                next_byte_counts[example[pos - size : pos]][byte] += 1
        suffix_counts.update(
            example[-size:] for size in range(1, min(len(example), order) + 1)
        )
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for context in (
            data[pos - size : pos] for size in range(min(pos, order), -1, -1)
        ):
            if counts := next_byte_counts[context]:
                escape_count = len(counts) + suffix_counts[context]
                total = escape_count + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits -= log2(counts.get(byte, escape_count) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 4, 6])
def test_code_lengths_match_reference_implementation(examples, order):
    values = [
        generate_text(4, 40),
        "",
        "t",
        generate_text(5, 30, OTHER_SYLLABLES),
        "never seen: 😀\x00",
    ]
    expected = [
        [
            compute_reference_bits(lang_texts, text, order)
            for lang_texts in TRAINING_TEXTS.values()
        ]
        for text in values
    ]
    np.testing.assert_allclose(
        code_lengths(train_language_model(examples, order), pa.array(values)), expected
    )


def count_distinct_ngrams(values: list[str]) -> int:
    encoded = [text.encode() for text in values]
    return len(
        {
            data[pos : pos + size]
            for data in encoded
            for pos in range(len(data))
            for size in range(1, 6)
        }
    )


def test_keeps_all_ngrams_when_exactly_at_max_grams(examples):
    sizes = [count_distinct_ngrams(values) for values in TRAINING_TEXTS.values()]
    assert [
        len(tree._grams)
        for tree in train_language_model(examples, max_grams=sum(sizes)).trees.values()
    ] == sizes


def test_builds_complete_trees_from_fewer_texts_when_over_max_grams(spark):
    corpus = sorted(
        (generate_text(seed, 4) for seed in range(300)),
        key=lambda text: xxh64_intdigest(text.encode(), 42),
    )
    docs = documents(
        spark,
        [
            *((0, text, "aa", None, None) for text in corpus),
            (0, "zü", "bb", None, None),
        ],
    )
    model = train_language_model(docs, max_grams=1_500)
    eval_text = generate_text(999, 50)
    assert (
        len(model.trees["aa"]._grams)
        <= 1_500 - len(model.trees["bb"]._grams)
        < count_distinct_ngrams(corpus)
    )
    aa_bits, bb_bits = code_lengths(model, pa.array([eval_text]))[0]
    assert bb_bits == pytest.approx(compute_reference_bits(["zü"], eval_text, 4))
    assert any(
        aa_bits
        == pytest.approx(compute_reference_bits(corpus[:num_texts], eval_text, 4))
        for num_texts in range(1, 300)
    )
    with pytest.raises(ValueError, match="too few"):
        train_language_model(docs, max_grams=20)


def test_next_byte_probabilities_sum_to_one(examples):
    model = train_language_model(examples)
    for context in (b"", b"ta", b"kusel", b"\xff\xfe"):
        bits = code_lengths(
            model,
            pa.array([context, *(context + bytes([byte]) for byte in range(256))]),
        )
        np.testing.assert_allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_ngrams_are_independent_of_block_size():
    values = pa.array(["", "abcdefgh", "i", "", "jklmn"])
    single_block, multi_block = (
        np.concatenate([ngrams for ngrams, _ in iter_longest_ngrams(values, 3, size)])
        for size in (99, 2)
    )
    assert single_block.tolist() == multi_block.tolist()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, examples):
    values = [
        generate_text(6, 3_000, OTHER_SYLLABLES) + LONG_TEXT,
        "züch",
        "12 + 34 = 46 😀",
        "ö",
    ]
    predictions = with_language(texts(spark, values), train_language_model(examples))
    assert collect_ordered_by_id(predictions, "lang_pred") == ["aa", "bb", "und", "bb"]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_docs = documents(
        spark, [(1, "same", "zz", None, None), (2, "same", "yy", None, None)]
    )
    for training_docs, expected in (
        (same_text_docs, ("yy", 0.5)),
        (documents(spark, []), ("und", 0)),
    ):
        predictions = with_language(same_text_docs, train_language_model(training_docs))
        assert set(predictions.select("lang_pred", "score").collect()) == {expected}


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            "text",
            "leak" if crc32(str(doc_id).encode()) % 4 == 2 else "zz",
            None,
            None,
        )
        for doc_id in range(12)
    ]
    predictions = queries.document_languages(
        spark, write_tables(tmp_path, {DOCUMENTS: rows})
    )
    assert set(predictions.select("lang_pred", "score").collect()) == {("zz", 1)}
