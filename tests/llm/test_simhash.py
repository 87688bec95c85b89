import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash

from reelsync.llm import byte_index, queries
from reelsync.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    find_simhash_duplicates,
    with_simhash,
)
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.session import temporary_settings
from reelsync.sources.scratch import Scratch, materialise
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_ordered_by_id,
    generate_text,
    texts,
    add_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF

UINT64_MASK = 2**64 - 1


def fingerprint_bit_by_bit(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_components(
    fingerprints: dict[int, int], distance: int = 4
) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= distance
    )
    return label_connected_components(fingerprints, edges)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def generate_clustered_fingerprints(
    seed: int, num_centres: int, cluster_size: int, max_bit_flips: int
) -> list[int]:
    """Generate distinct signed 64-bit fingerprints clustered around random centres."""
    rng, values = random.Random(seed), set()
    for centre in (rng.getrandbits(64) for _ in range(num_centres)):
        for _ in range(cluster_size):
            values.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
                )
            )
    return sorted(value - 2**63 for value in values)


def test_fingerprints_match_reference_implementation(spark):
    values = [
        None,
        " \t",
        "One",
        "É é\x85\xa0 b\x0bc",
        "a b c d",
        "A b c d e",
        "x " * 9 + "y z",
        LONG_TEXT[:90_000],
    ]
    actual = collect_ordered_by_id(with_simhash(texts(spark, values)), "fingerprint")
    assert [value & UINT64_MASK for value in actual] == list(
        map(fingerprint_bit_by_bit, values)
    )


@pytest.mark.parametrize("matches", range(1, 9))
def test_every_combination_of_matching_positions_contains_an_anchor_set(matches):
    anchor_sets = list(map(set, byte_index.select_anchor_sets(matches)))
    assert all(
        any(anchors <= set(positions) for anchors in anchor_sets)
        for positions in combinations(range(8), matches)
    )


def test_count_filter_returns_exactly_the_pairs_with_enough_matching_bytes():
    rng = random.Random(1)
    rows = [bytes(3) + bytes(rng.choices(range(4), k=5)) for _ in range(80)]
    index = byte_index.ByteIndex(
        np.frombuffer(b"".join(rows), "<i8"), np.array([80]), np.array([0xFFFFFF]), 6
    )
    expected = [
        (a, b)
        for a, b in permutations(range(80), 2)
        if sum(map(int.__eq__, rows[a], rows[b])) >= 6
    ]
    assert list(zip(*index.candidates(np.arange(80), np.arange(80)))) == expected != []


@pytest.mark.parametrize(("centres", "most_searching"), [(1, 1 / 3), (3, 1)])
def test_near_duplicate_grouping_matches_brute_force_with_few_searches(
    monkeypatch, centres, most_searching
):
    monkeypatch.setattr(byte_index, "TALLIES_AT_ONCE", 1)
    values = sorted(
        {
            value | 0xFFFFFF
            for value in generate_clustered_fingerprints(
                3, centres, 1_200 // centres, 9
            )
        }
    )
    index = byte_index.ByteIndex(
        np.array(values), np.array([len(values)]), np.array([0xFFFFFF]), 4
    )
    batch_sizes = []
    original_candidates = index.candidates
    index.candidates = lambda rows, groups: batch_sizes.append(
        len(rows)
    ) or original_candidates(rows, groups)
    assert dict(enumerate(index.groups(4))) == brute_force_components(
        dict(enumerate(values))
    )
    assert sum(batch_sizes) < most_searching * len(values)


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(4, 2048), (4, 40), (0, 2048), (2, 8), (6, 2048)]
)
def test_hamming_edges_match_brute_force_components_with_bounded_shards(
    spark, distance, shard_rows
):
    values = [
        *generate_clustered_fingerprints(1, 1, 500, 7),
        *generate_clustered_fingerprints(2, 150, 3, 4),
    ]
    fingerprints_df = materialise(
        spark.createDataFrame([(value,) for value in values], "fingerprint long")
    )
    with Scratch(spark) as scratch:
        edges = byte_index.find_hamming_edges(
            fingerprints_df, distance, shard_rows, scratch
        ).collect()
        shards = (
            byte_index._build_bounded_shards(
                fingerprints_df, distance, shard_rows, scratch
            )
            .distinct()
            .collect()
        )
    assert label_connected_components(values, edges) == brute_force_components(
        {value: value for value in values}, distance
    )
    assert max(Counter(entry[:2] for entry in shards).values()) <= shard_rows


def test_skewed_exact_and_near_duplicate_groups_with_large_table_conf(spark):
    original = generate_text(2, 400)
    values = [
        *(f"{original} {generate_text(i, i % 25)}" for i in range(120)),
        *["copy"] * 60,
        generate_text(3, 50),
    ]
    with temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 10}):
        actual = collect_ordered_by_id(
            find_simhash_duplicates(texts(spark, values), SimHashConfig(shard_rows=32)),
            "component_id",
        )
    assert dict(enumerate(actual)) == brute_force_components(
        dict(enumerate(map(fingerprint_bit_by_bit, values)))
    )


def test_simhash_components_query_matches_brute_force(
    spark, sample_dir, sample_documents
):
    fingerprints = {
        doc_id: fingerprint_bit_by_bit(row["text"])
        for doc_id, row in sample_documents.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_components(fingerprints).items()
    ]
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    blank_text_rows = [(doc_id, 3) for doc_id in (3, 4, 5, None)]
    expected = [
        (1, 1),
        (1, 1),
        (2, 1),
        *blank_text_rows,
        (6, 6),
        (7, 7),
        (7, 7),
        (None, None),
    ]
    assert Counter(
        find_simhash_duplicates(docs).select("doc_id", "component_id").collect()
    ) == Counter(expected)
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 6, 7, 7, None]
    )


def test_empty_table(spark):
    assert find_simhash_duplicates(documents(spark, [])).collect() == []
