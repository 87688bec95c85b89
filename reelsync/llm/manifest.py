"""Merkle manifest for a corpus: a root digest that commits to every document, plus per-document inclusion proofs.

Each source has a tree over its documents, ordered by ID. The roots of these trees (subroots), ordered by source, are
the leaves of a top-level tree. All nodes are stored in postorder logs (see `postorder`). Only digests are shuffled,
never texts or proofs.
"""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
)

from reelsync.llm.postorder import (
    build_merkle_log,
    block_index,
    get_block_proof_paths,
    folded_root,
    proof,
)
from reelsync.operators.ordering import add_row_numbers
from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch, materialise

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Per-source trees are numbered from 0 by their leaf index in the top-level tree.
TOP_TREE_ID = -1


def leaf_digest() -> Column:
    """Return the SHA-256 of `LEAF_COLUMNS`, each encoded as `<byte length>:<value>`, or `-` if null."""
    values = (col(name).cast("string") for name in LEAF_COLUMNS)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """Tables `entries` (doc_id, leaf, tree, size, index), `sources` (source, tree, size, subroot) and a node `log`."""

    entries: DataFrame
    sources: DataFrame
    log: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build the manifest for all rows of `docs`, scanning the input once.

        Null sources and IDs sort first, and null is distinct from an empty string. Ties on ID are broken by leaf
        digest, and each duplicate row gets its own leaf. Extra columns are ignored regardless of name.
        Empty input produces no nodes and no root.
        """
        return cls._of_leaves(_build_leaves(docs))

    @classmethod
    def _of_leaves(cls, leaves: DataFrame) -> Self:
        with Scratch(leaves.sparkSession) as scratch:
            # Wrap the join key in a struct for null-safe equality.
            leaves = scratch.keep(
                leaves.select(struct("source").alias("key"), "doc_id", "leaf")
            )
            ranked = add_row_numbers(leaves, [], ["key", "doc_id", "leaf"], "rank")
            spans = scratch.keep(
                ranked.groupBy("key").agg(
                    F.min("rank").alias("first"), count("*").alias("size")
                )
            )
            trees = scratch.keep(add_row_numbers(spans, [], ["first"], "tree"))
            joined = salted_join(ranked, trees, "key", hot=HotKeys(leaves, "key"))
            entries = materialise(
                joined.selectExpr(
                    "doc_id", "leaf", "tree", "size", "rank - first AS index"
                )
            )
            source_log = build_merkle_log(entries.withColumnRenamed("leaf", "digest"))
            source_roots = trees.join(source_log.filter("is_root"), "tree")
            sources = materialise(
                source_roots.selectExpr(
                    "key.source", "tree", "size", "digest AS subroot"
                )
            )
        return cls(
            entries,
            sources,
            source_log.unionByName(build_merkle_log(_build_top_leaves(sources))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def save(self, path: str) -> None:
        """Write the three tables as Parquet. Fails if any of them already exists."""
        for table in fields(self):
            getattr(self, table.name).write.parquet(f"{path}/{table.name}")

    def extended(self, docs: DataFrame) -> Self:
        """Return the manifest `of` would build for the existing documents plus `docs`, without rereading old texts.

        The trees are rebuilt from the stored leaves, so new rows may have any ID or source, or duplicate existing rows.
        If they sort after a source's existing rows, its complete subtrees keep their positions in its log.
        """
        existing = salted_join(
            self.entries, self.sources.select("tree", "source"), "tree"
        )
        return self._of_leaves(
            _build_leaves(docs).unionByName(existing.select("source", "doc_id", "leaf"))
        )

    def root(self) -> str | None:
        root_row = self.log.filter(
            col("is_root") & (col("tree") == TOP_TREE_ID)
        ).first()
        return root_row and root_row.digest

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, leaf, subroot, root, proof, folded_root, verified) for each row of `docs`.

        `docs` may be a subset of the corpus. `leaf`, `subroot`, `root` and `proof` come from the manifest.
        `folded_root` is recomputed from the row's current content and that proof; `verified` is true if it equals
        `root`. Each row is matched to the first entry with the same digest, falling back to the first with the same ID,
        so duplicates get the same result. ID matching is null-safe. Unmatched rows have nulls and are not verified.
        Extra columns are ignored, and empty input returns no rows.
        """
        matched = materialise(
            self._with_entries(docs.select("doc_id", leaf_digest().alias("current")))
        )
        matched = matched.withColumn("block", block_index(col("index")))
        blocks = matched.select("tree", "size", "block").dropna().distinct()
        paths = salted_join(
            get_block_proof_paths(self.log, blocks),
            self._source_proofs(),
            "tree",
            hot=HotKeys(blocks, "tree"),
        )
        steps = concat(proof(col("levels"), col("index")), "upper")
        root = lit(self.root()).cast("string")
        with_paths = salted_join(matched, paths, ["tree", "block"], "left")
        proofs = with_paths.select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            steps.alias("proof"),
            "current",
        )
        recomputed = proofs.withColumn(
            "folded_root", folded_root(col("current"), col("proof"))
        ).drop("current")
        return recomputed.withColumn(
            "verified", (col("folded_root") == col("root")).eqNullSafe(True)
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, leaf, n_missing) for each leaf that occurs more often in the manifest than in `docs`.

        Inclusion proofs only cover rows that are present, so use this to check that a copy of the corpus is complete.
        Modified rows and dropped duplicates count as missing. Comparisons are null-safe. Extra columns and rows absent
        from the manifest are ignored, and empty input reports every leaf as missing.
        """
        expected, actual = (
            df.select("doc_id", "leaf") for df in (self.entries, _build_leaves(docs))
        )
        deltas = expected.withColumn("tally", lit(1)).unionByName(
            actual.withColumn("tally", lit(-1))
        )
        return (
            deltas.groupBy("doc_id", "leaf")
            .agg(F.sum("tally").alias("n_missing"))
            .filter("n_missing > 0")
        )

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Add the matching entry's (tree, index, size, leaf) to `df` (doc_id, current)."""
        first_entry = F.min(struct("tree", "index", "size", "leaf"))
        id_key = struct("doc_id").alias("id_key")
        by_leaf = self.entries.groupBy(col("leaf").alias("current")).agg(
            first_entry.alias("equal")
        )
        by_id = self.entries.groupBy(id_key).agg(first_entry.alias("namesake"))
        keyed = materialise(df.select("*", id_key))
        with_leaf_match = salted_join(keyed, by_leaf, "current", "left")
        with_id_match = salted_join(
            with_leaf_match, by_id, "id_key", "left", HotKeys(keyed, "id_key")
        )
        return with_id_match.withColumn("entry", coalesce("equal", "namesake")).select(
            *df.columns, "entry.*"
        )

    def _source_proofs(self) -> DataFrame:
        """Return (tree, subroot, upper), where `upper` is the subroot's inclusion proof in the top-level tree."""
        leaves = _build_top_leaves(self.sources).withColumn(
            "block", block_index(col("index"))
        )
        paths = get_block_proof_paths(
            self.log, leaves.select("tree", "size", "block").distinct()
        )
        proofs = leaves.join(paths, "block").select(
            "index", "digest", proof(col("levels"), col("index"))
        )
        return materialise(proofs.toDF("tree", "subroot", "upper"))


def _build_leaves(docs: DataFrame) -> DataFrame:
    return docs.select("source", "doc_id", leaf_digest().alias("leaf"))


def _build_top_leaves(sources: DataFrame) -> DataFrame:
    tree_exprs = f"{TOP_TREE_ID}L AS tree", f"{sources.count()}L AS size"
    return sources.selectExpr(*tree_exprs, "tree AS index", "subroot AS digest")
