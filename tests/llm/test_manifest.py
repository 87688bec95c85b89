from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from reelsync.llm.manifest import Manifest
from reelsync.llm.postorder import build_merkle_log
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.session import temporary_settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.support import LARGE_TABLE_CONF, collect_records


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + 16] for start in range(0, len(nodes), 16)
        ]
        for index, proof in enumerate(proofs):
            group_index, offset = divmod(index // leaves_per_node, 16)
            proof.append(
                {
                    "left": sibling_groups[group_index][:offset],
                    "right": sibling_groups[group_index][offset + 1 :],
                }
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * 16
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple]) -> dict[str, dict]:
    """Map each leaf hash to its subroot, root and proof. Duplicate leaves use the first occurrence."""
    leaves_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        leaves_by_source[row[3]].append(leaf_of(row))
    sources = sorted(
        leaves_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        build_reference_merkle_tree(leaves_by_source[source]) for source in sources
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees]
    )
    entries = {}
    for source, (subroot, leaf_proofs), subroot_proof in zip(
        sources, trees, subroot_proofs, strict=True
    ):
        for leaf, leaf_proof in zip(leaves_by_source[source], leaf_proofs, strict=True):
            entries.setdefault(
                leaf,
                {
                    "leaf": leaf,
                    "subroot": subroot,
                    "root": root,
                    "proof": leaf_proof + subroot_proof,
                },
            )
    return entries


def assert_all_verified(docs, rows: list[tuple]) -> None:
    actual = collect_records(Manifest.of(docs).verify(docs))
    expected = build_reference_manifest(rows)
    assert Counter((row["doc_id"], row["leaf"]) for row in actual) == Counter(
        (row[0], leaf_of(row)) for row in rows
    )
    for row in actual:
        assert row == {
            "doc_id": row["doc_id"],
            **expected[row["leaf"]],
            "folded_root": row["root"],
            "verified": True,
        }


def build_reference_merkle_log(leaves: list[str]) -> list[str]:
    log, pending_by_level = [], defaultdict(list)

    def append_node(level: int, node: str) -> None:
        log.append(node)
        pending_by_level[level].append(node)
        if len(pending_by_level[level]) == 16:
            append_node(level + 1, digest(*pending_by_level.pop(level)))

    for leaf in leaves:
        append_node(0, leaf)
    while sum(map(len, pending_by_level.values())) > 1:
        lowest_level = min(pending_by_level)
        append_node(lowest_level + 1, digest(*pending_by_level.pop(lowest_level)))
    return log


def test_distributed_merkle_log_matches_sequential_reference(spark):
    sizes = [1, 2, 16, 17, 255, 256, 257, 4_096, 4_097, 65_537]
    trees = spark.createDataFrame(list(enumerate(sizes)), "tree long, size long")
    leaves = trees.selectExpr(
        "*", "explode(sequence(0, size - 1)) AS index"
    ).selectExpr("*", "string(index) AS digest")
    logs = [build_reference_merkle_log(list(map(str, range(size)))) for size in sizes]
    expected = [
        (tree, position, node, position == len(log) - 1)
        for tree, log in enumerate(logs)
        for position, node in enumerate(log)
    ]
    assert sorted(build_merkle_log(leaves).collect()) == expected


def test_proofs_verify_with_skewed_sources(spark):
    source_names = ["", None, "￿", "😀", *(f"s{i}" for i in range(270))]
    rows = [
        (
            i - 99,
            f"é{i}",
            "aa",
            "hot" if i < 4_097 else source_names[i % len(source_names)],
            2,
        )
        for i in range(4_500)
    ]
    with temporary_settings(spark, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 10}):
        assert_all_verified(documents(spark, rows[::-1]), rows)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1]], ids=["odd rows", "a lone leaf"]
)
def test_verifies_edge_case_tables(spark, rows):
    assert_all_verified(add_conflicting_columns(documents(spark, rows)), rows)


def test_saved_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [(doc_id, "text", "aa", "web", 4) for doc_id in range(40)]
    Manifest.of(documents(spark, rows)).save(str(tmp_path))
    modified_rows = [
        (1, "Text", "aa", "web", 4),
        (2, "text", None, "web", 4),
        (3, "text", "aa", "books", 4),
    ]
    manifest = Manifest.load(spark, str(tmp_path))
    actual = sorted(
        manifest.verify(
            documents(spark, [rows[0], *modified_rows, (99, *rows[0][1:])])
        ).collect()
    )
    assert manifest.root() == build_reference_manifest(rows)[leaf_of(rows[0])]["root"]
    assert [row.verified for row in actual] == [True, False, False, False, False]
    assert [row.leaf for row in actual] == [*map(leaf_of, rows[:4]), None]


def test_extended_manifest_matches_full_rebuild_and_preserves_complete_subtrees(spark):
    last_source_rows = [
        (doc_id, "text", "aa", "\U0010ffff", 4) for doc_id in range(300)
    ]
    old_rows = [*last_source_rows[:260], *EDGE_CASE_ROWS[::2]]
    new_rows = [*EDGE_CASE_ROWS, *last_source_rows[260:]]
    extended = Manifest.of(documents(spark, old_rows)).extended(
        add_conflicting_columns(documents(spark, new_rows))
    )
    assert (
        extended.root()
        == build_reference_manifest(old_rows + new_rows)[leaf_of(last_source_rows[0])][
            "root"
        ]
    )
    log = extended.log.filter(f"tree = {extended.sources.count() - 1}").orderBy(
        "position"
    )
    expected_prefix = build_reference_merkle_log(
        list(map(leaf_of, last_source_rows[:256]))
    )
    assert [node.digest for node in log.take(len(expected_prefix))] == expected_prefix


def test_missing_reports_deleted_rows_deleted_duplicates_and_modified_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "text", "aa", "web", 4)] * 3,
        (8, "text", "aa", "web", 4),
    ]
    manifest = Manifest.of(documents(spark, rows))
    for current_rows in (
        rows,
        [*rows[:-1:2], (8, "Text", "aa", "web", 4), (99, None, None, None, None)],
        [],
    ):
        missing_counts = Counter(rows) - Counter(current_rows)
        actual = manifest.missing(
            add_conflicting_columns(documents(spark, current_rows))
        ).collect()
        assert Counter(actual) == Counter(
            (row[0], leaf_of(row), count) for row, count in missing_counts.items()
        )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_manifest = Manifest.of(documents(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(documents(spark, [])).collect() == []
    )
    assert empty_manifest.verify(documents(spark, EDGE_CASE_ROWS[:1])).collect() == [
        (1, None, None, None, None, None, False)
    ]
