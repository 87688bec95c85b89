"""Language identification: predict the language whose byte-level context tree encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    transform,
    try_element_at,
    xxhash64,
)

from reelsync.llm.batches import (
    limit_arrow_batch_size,
    factorize,
    readable,
    with_arrow_udf_columns,
)
from reelsync.llm.context_tree import MAX_ORDER, ContextTree, iter_longest_ngrams
from reelsync.sources.scratch import Scratch

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 4_000_000
) -> LanguageModel:
    """Train one context tree per `lang` on the full `text`, with contexts of up to `order` bytes and no n-gram pruning.

    The trees are broadcast, so `max_grams` caps their total number of n-grams. All labelled rows are used if the trees
    fit. Otherwise the languages with the largest trees are repeatedly downsampled by text hash until the unpruned
    trees fit. Raises `ValueError` if this leaves a language with no texts.

    Rows with a null `lang` or a null or empty text are ignored, and duplicate rows are each counted. Empty input
    returns a model with no languages.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    counts = _count_ngrams_within_limit(docs, order, max_grams)
    trees = {
        lang: ContextTree(rows["gram"].to_numpy(), rows["count"].to_numpy())
        for lang, rows in _split_by_language(counts)
    }
    return LanguageModel(order, trees)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text` only, and `score`, its probability under a uniform prior.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows. Other columns pass through, including nulls, unless an output column of the same name overwrites them.
    """
    labels = pa.array([*model.trees, UNDETERMINED])

    def predict(texts: pa.Array) -> dict:
        label_indices = np.full(len(texts), len(model.trees))
        score = np.zeros(len(texts))
        if model.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = code_lengths(model, texts)[has_letter]
            label_indices[has_letter] = bits.argmin(axis=1)
            score[has_letter] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
                axis=1
            )
        return {"lang_pred": labels.take(label_indices), "score": score}

    return with_arrow_udf_columns(
        docs, predict, "lang_pred string, score double", readable()
    )


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the exact code length in bits of each text (row) under each language (column)."""
    bits = np.zeros((len(texts), len(model.trees)))
    for ngrams, offsets in iter_longest_ngrams(texts, model.order):
        unique_ngrams, inverse_indices = factorize(ngrams)
        sort_indices = np.argsort(unique_ngrams)
        ngram_bits = np.empty(len(unique_ngrams))
        text_indices = np.flatnonzero(np.diff(offsets))
        for lang_idx, tree in enumerate(model.trees.values()):
            ngram_bits[sort_indices] = tree.code_lengths(unique_ngrams[sort_indices])
            bits[text_indices, lang_idx] += np.add.reduceat(
                ngram_bits.take(inverse_indices), offsets[text_indices]
            )
    return bits


def _count_ngrams_within_limit(docs: DataFrame, order: int, max_grams: int) -> pa.Table:
    fractions, sampled_df = {}, docs
    while True:
        with Scratch(docs.sparkSession) as scratch:
            counts_df = scratch.keep(_count_ngrams(sampled_df, order))
            tree_sizes = dict(counts_df.groupBy("lang").count().take(max_grams + 1))
            if missing_langs := fractions.keys() - tree_sizes.keys():
                raise ValueError(
                    f"{max_grams} grams are too few to learn from any text in {min(missing_langs)}."
                )
            if sum(tree_sizes.values()) <= max_grams:
                return counts_df.toArrow()
        quota = max_grams / len(tree_sizes)
        fractions |= {
            lang: fractions.get(lang, 1) * min(quota / size, 0.5)
            for lang, size in tree_sizes.items()
            if size > quota
        }
        fraction_by_lang = map_from_arrays(
            lit(list(fractions)), lit(list(fractions.values()))
        )
        uniform_hash = shiftrightunsigned(xxhash64("text"), 16) / 2**48
        sampled_df = docs.filter(
            uniform_hash < coalesce(try_element_at(fraction_by_lang, "lang"), lit(1))
        )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return (lang, gram, count) for n-grams of every length.

    Tasks count only the longest n-grams. Counts for shorter ones are then aggregated from their suffixes.
    """

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _split_by_language(batch):
                block_counts = [
                    pc.value_counts(ngrams)
                    for ngrams, _ in iter_longest_ngrams(rows["text"], order)
                ]
                counts_table = pa.Table.from_struct_array(
                    pa.concat_arrays(block_counts)
                )
                totals = counts_table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = [
                    pa.repeat(lang, len(totals)),
                    totals["values"],
                    totals["counts_sum"],
                ]
                yield from pa.table(
                    columns, names=["lang", "gram", "count"]
                ).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    train_df = docs.filter("lang IS NOT NULL AND text != ''").select(
        "lang", readable().alias("text")
    )
    partial_counts_df = train_df.mapInArrow(
        count_longest_ngrams, "lang string, gram long, count long"
    )
    longest_ngrams_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    leading_bits = F.filter(
        lit([1 << 8 * size for size in range(1, order + 2)]),
        lambda bit: bit <= col("gram"),
    )
    suffixes = explode(transform(leading_bits, lambda bit: col("gram") % bit + bit))
    return (
        longest_ngrams_df.withColumn("gram", suffixes)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _split_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    return (
        (lang, rows.filter(pc.equal(rows["lang"], lang)))
        for lang in sorted(rows["lang"].unique().to_pylist())
    )
