import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelsync.llm import corpus, minhash, near_links, queries, queries_sql
from reelsync.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelsync.llm.overlap import SetIndex
from reelsync.llm.words import TokenizedBatch
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.session import temporary_settings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_ordered_by_id,
    generate_text,
    texts,
    add_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, run_sql, stopping


def shingles(text: str) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_components(values: list[str], threshold: str) -> list[int]:
    shingle_sets, component_ids = [shingles(text) for text in values], list(
        range(len(values))
    )
    for i, j in combinations(range(len(values)), 2):
        if shingle_sets[i] and len(shingle_sets[i] & shingle_sets[j]) >= Fraction(
            threshold
        ) * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_numbered_tokens(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def tangle() -> list[str]:
    """Near-threshold clusters with and without their original, a long similarity chain, and texts sharing a passage."""
    rng = random.Random(3)
    near_threshold = [
        edited(generate_text(seed, 150), rng.randint(1, 4), rng)
        for seed in (1, 2)
        for _ in range(50)
    ]
    chain = [make_numbered_tokens("c", 6 * step, 100) for step in range(40)]
    shared_passage_texts = [
        f"{generate_text(3, 120)} {generate_text(100 + seed // 2, rng.randint(5, 40))}"
        for seed in range(60)
    ]
    values = [
        generate_text(1, 150),
        *near_threshold,
        *chain,
        *shared_passage_texts,
        *near_threshold[:5],
        *(generate_text(seed, 30) for seed in range(10, 20)),
    ]
    return rng.sample(values, len(values))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)
    assert_rows_equal(queries.near_duplicate_components(spark, sample_dir), expected)


def test_components_match_brute_force(spark, tangle):
    assert collect_ordered_by_id(
        find_near_duplicates(texts(spark, tangle)), "component_id"
    ) == brute_force_components(tangle, "0.8")


def test_hot_buckets_and_small_blocks_preserve_components(spark, tangle, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_links, "FIRST_CHOICES", 1)
    with temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 10}):
        actual = collect_ordered_by_id(
            find_near_duplicates(
                texts(spark, tangle), NearDedupConfig(0.85, block_rows=6)
            ),
            "component_id",
        )
    assert actual == brute_force_components(tangle, "0.85")


def test_large_cluster_is_merged_without_comparing_block_pairs(spark):
    rng = random.Random(4)
    original = generate_text(5, 150)
    values = [*(edited(original, 2, rng) for _ in range(400)), original]
    with stopping(near_links, "_block_pairs"):
        result_df = find_near_duplicates(
            texts(spark, values), NearDedupConfig(0.85, block_rows=20)
        )
    assert set(collect_ordered_by_id(result_df, "component_id")) == {0}


def test_shared_passage_avoids_all_pairs_comparison_and_preserves_components(
    spark, monkeypatch
):
    passage = make_numbered_tokens("p", 0, 180)
    row_counts = []
    original_block_pairs = near_links._block_pairs
    shared_passage_texts = [
        f"{passage} {make_numbered_tokens(f'own{i}-', 0, 20 + i % 30)}"
        for i in range(600)
    ]
    values = [
        *shared_passage_texts,
        shared_passage_texts[7] + " again",
        f"{passage} {make_numbered_tokens('few', 0, 10)}",
    ]

    def spy_block_pairs(members):
        row_counts.append(original_block_pairs(members).count())
        return original_block_pairs(members)

    monkeypatch.setattr(near_links, "_block_pairs", spy_block_pairs)
    actual = collect_ordered_by_id(
        find_near_duplicates(
            texts(spark, values), NearDedupConfig(0.85, block_rows=20)
        ),
        "component_id",
    )
    assert actual == brute_force_components(values, "0.85") and len(set(actual)) == 561
    # Comparing all block pairs would replicate each text 30 times.
    assert sum(row_counts) < 3 * len(values)


@pytest.fixture
def texts_verified(monkeypatch) -> list[int]:
    """Record how many texts are sent to exact verification in each comparison round."""
    counts = []
    original_verified = near_links.CandidateVerifier._verified

    def spy_verified(verifier, candidates):
        counts.append(candidates.count())
        return original_verified(verifier, candidates)

    monkeypatch.setattr(near_links.CandidateVerifier, "_verified", spy_verified)
    return counts


def test_sequential_test_alone_prunes_hot_bucket_before_exact_verification(
    spark, texts_verified, monkeypatch
):
    monkeypatch.setattr(
        minhash.CandidateFilter, "within_reach", lambda _self, _sketches, *pairs: pairs
    )
    shared_passage_texts = [
        f"{make_numbered_tokens('p', 0, 150)} {make_numbered_tokens(f'own{i}-', 0, 50)}"
        for i in range(6_000)
    ]
    result_df = find_near_duplicates(
        texts(spark, [*shared_passage_texts, shared_passage_texts[7] + " again"]),
        NearDedupConfig(0.85),
    )
    assert collect_ordered_by_id(result_df, "component_id") == [*range(6_000), 7]
    assert 2 <= sum(texts_verified) < 10


@pytest.mark.parametrize(
    ("choices", "most_visits"),
    [(6, 3), (3, 10)],
    ids=["far apart", "many at the threshold"],
)
def test_templated_near_misses_shuffle_few_texts_and_preserve_components(
    spark, texts_verified, choices, most_visits
):
    rng = random.Random(6)
    slot_values = {tuple(rng.choices(range(choices), k=9)) for _ in range(400)}
    values = [
        " ".join(
            f"{make_numbered_tokens('t', 19 * position, 19)} v{word}"
            for position, word in enumerate(words)
        )
        for words in slot_values
    ]
    actual = collect_ordered_by_id(
        find_near_duplicates(
            texts(spark, values), NearDedupConfig(0.85, block_rows=20)
        ),
        "component_id",
    )
    assert actual == brute_force_components(values, "0.85") and 10 < len(values) - len(
        set(actual)
    )
    # Shuffling texts to every block pair would replicate each one at least 20 times.
    assert sum(texts_verified) < most_visits * len(values)


def test_verifies_few_edges_per_text_in_dense_graph(spark, texts_verified):
    rng = random.Random(6)
    slot_values = {
        (*words, sum(words) % 4)
        for words in (rng.choices(range(4), k=8) for _ in range(800))
    }
    slots = [
        [
            f"{make_numbered_tokens('t', 20 * position, 10)} v{variant} {make_numbered_tokens('u', 20 * position, 10)}"
            for variant in range(4)
        ]
        for position in range(9)
    ]
    values = [
        " ".join(slot[word] for slot, word in zip(slots, words))
        for words in slot_values
    ]
    actual = collect_ordered_by_id(
        find_near_duplicates(
            texts(spark, values), NearDedupConfig(0.85, block_rows=20)
        ),
        "component_id",
    )
    assert actual == brute_force_components(values, "0.85")
    assert sum(texts_verified) < 2 * near_links.FIRST_CHOICES * len(values)


def test_bitmap_filter_has_no_false_negatives(tangle):
    candidate_filter = minhash.CandidateFilter(0.85, 1e-6)
    shingle_sets = [shingles(text) for text in tangle]
    sketches = minhash.Sketches.of(
        pa.record_batch(
            minhash.sketch(pa.array(tangle), 5, candidate_filter)
        ).to_struct_array()
    )
    pairs = list(combinations(range(len(shingle_sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    }
    candidate_pairs = set(
        zip(*candidate_filter.within_reach(sketches, *np.transpose(pairs)))
    )
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        similar_pairs
    )


def test_threshold_is_exact_and_tokenization_uses_ascii_whitespace_and_case_folding(
    spark,
):
    at_threshold = [make_numbered_tokens("a", 0, 24), make_numbered_tokens("a", 0, 21)]
    below_threshold = [
        make_numbered_tokens("b", 0, 1004),
        make_numbered_tokens("b", 0, 853),
    ]
    short_texts = ["Two Words", "\x0btwo\r\nwords ", "two words", "words two", "É", "é"]
    values = [
        *at_threshold,
        *below_threshold,
        *short_texts,
        "x " * 50,
        "x " * 5,
        "x " * 4,
        LONG_TEXT,
        LONG_TEXT + " more",
    ]
    result_df = find_near_duplicates(texts(spark, values), NearDedupConfig(0.85))
    assert collect_ordered_by_id(result_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
    ]
    assert collect_ordered_by_id(result_df, "n_shingles") == [
        len(shingles(text)) for text in values
    ]


def test_set_index_returns_exact_intersection_and_union_sizes(tangle):
    values = (
        [text for text in tangle if text.startswith(generate_text(3, 9))]
        + tangle[:9]
        + ["few words"]
    )
    index = SetIndex(TokenizedBatch(pa.array(values)), 5)
    shingle_sets = [shingles(text) for text in values]
    for position, query_set in enumerate(shingle_sets):
        assert list(zip(*index.overlaps(position))) == [
            (len(query_set & other_set), len(query_set | other_set))
            for other_set in shingle_sets
        ]


def compute_pair_sketches(num_shared: int, num_pairs: int) -> dict:
    """Sketch pairs of adjacent rows: a set of 100 shingles, then a subset of `num_shared` of them."""
    values = [
        make_numbered_tokens(f"p{pair_index}-", 0, size + 4)
        for pair_index in range(num_pairs)
        for size in (100, num_shared)
    ]
    return minhash.sketch(pa.array(values), 5, minhash.CandidateFilter(0.85, 1e-6))


def compute_pair_signatures(num_shared: int, num_pairs: int) -> np.ndarray:
    return np.array(
        [
            list(signature)
            for signature in compute_pair_sketches(num_shared, num_pairs)["signature"]
        ]
    )


def test_band_of_eight_hashes_has_expected_collision_rate():
    buckets = np.array(compute_pair_sketches(85, 2_000)["buckets"])
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.85**8, abs=0.006)
    assert len(np.unique(buckets[::2])) == buckets[::2].size


def test_signature_match_counts_have_binomial_mean_and_variance():
    signatures = compute_pair_signatures(85, 2_000)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    match_rate = 0.85 + 0.15 * minhash.RANDOM_MATCH_PROBABILITY
    assert match_counts.mean() == pytest.approx(
        match_rate * minhash.SIGNATURE_BYTES, abs=0.6
    )
    assert match_counts.var() == pytest.approx(
        match_rate * (1 - match_rate) * minhash.SIGNATURE_BYTES, rel=0.15
    )


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    def compute_pass_rate(num_shared: int, miss_probability: float) -> float:
        left_indices = np.arange(0, 2_000, 2)
        candidate_filter = minhash.CandidateFilter(0.85, miss_probability)
        assert (
            1 - 0.85**candidate_filter.band_size
        ) ** candidate_filter.bands <= miss_probability / 2
        return (
            len(
                candidate_filter.survivors(
                    compute_pair_signatures(num_shared, 1_000),
                    left_indices,
                    left_indices + 1,
                )[0]
            )
            / 1_000
        )

    assert 0.9 <= compute_pass_rate(85, 0.2) < 1
    assert compute_pass_rate(85, 1e-6) == 1
    assert compute_pass_rate(60, 1e-6) == 0


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    clustered_rows = [(1, 1, True), (1, 1, True), (2, 1, False)]
    singleton_rows = [
        (doc_id, doc_id, True) for doc_id in (3, 4, 5, 6, 7, 7, None, None)
    ]
    assert Counter(find_near_duplicates(docs).drop("n_shingles").collect()) == Counter(
        [*clustered_rows, *singleton_rows]
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        add_conflicting_columns(
            documents(spark, [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]])
        ),
    )


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
