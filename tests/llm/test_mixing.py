import re
from collections import Counter
from functools import reduce
from itertools import accumulate, count
from math import exp, lgamma, log, sqrt

import pytest
from pyspark.sql.functions import col, expr, lit
from xxhash import xxh64_intdigest

from reelsync.llm import queries
from reelsync.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from reelsync.operators.skew import HOT_ROWS_SETTING
from reelsync.session import temporary_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    add_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, get_physical_plan, collect_records


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from three sources (web, books and null) of 90,000, 40,000 and 10,000 bytes, including separators."""
    doc_specs = [("web", 9)] * 9_000 + [("books", 39)] * 1_000 + [(None, 4)] * 2_000
    return documents(
        spark,
        (
            (doc_id, "x" * size, None, source, None)
            for doc_id, (source, size) in enumerate(doc_specs)
        ),
    )


def reference_poisson_quantile(probability: float, mean: float) -> int:
    pmf = (exp(k * log(mean) - mean - lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def reference_xxhash64(*values: bytes | int) -> int:
    """Compute Spark's `xxhash64` as an unsigned integer, seeding each value's hash with the previous hash."""
    encoded = (
        value if isinstance(value, bytes) else value.to_bytes(8, "little")
        for value in values
    )
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), encoded, 42)


def test_query_matches_row_by_row_reference(spark, sample_dir, sample_documents):
    sizes, expected = Counter(), []
    for row in sample_documents.values():
        sizes[row["source"]] += len(row["text"].encode()) + 1
    for doc_id, row in sample_documents.items():
        rate = (
            sizes.total() / sum(map(sqrt, sizes.values())) / sqrt(sizes[row["source"]])
        )
        row_hash = reference_xxhash64(
            bytes(4), doc_id, reference_xxhash64(row["text"].encode())
        )
        for copy_index in range(
            reference_poisson_quantile((row_hash >> 16) / 2**48, rate)
        ):
            expected.append(
                row
                | {
                    "copy": copy_index,
                    "shuffle_key": reference_xxhash64(row_hash, copy_index) >> 1,
                }
            )
    assert collect_records(queries.tempered_mix(spark, sample_dir)) == sorted(
        expected, key=lambda row: row["shuffle_key"]
    )


def test_copies_of_duplicate_rows_are_adjacent(spark):
    duplicated_df = documents(
        spark, [(doc_id, "text", None, "web", None) for doc_id in range(20)] * 2
    )
    rows = mix_sources(
        duplicated_df, compute_sampling_rates(duplicated_df, epochs=3)
    ).collect()
    assert rows[::2] == rows[1::2] != []


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (probability, mean)
        for probability in (1e-9, 0.2, 0.5, 0.9, 1 - 1e-7)
        for mean in (1e-4, 0.7, 1.0, 12.5, 2_000.0)
    ]
    cases_df = spark.createDataFrame(cases, ["uniform", "mean"])
    quantiles_df = cases_df.select(poisson_quantile(col("uniform"), col("mean")))
    assert [quantile for (quantile,) in quantiles_df.collect()] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_sampling_rates_follow_weights_or_temperature_scaled_sizes(docs):
    def collect_rates(**options) -> dict:
        return dict(
            compute_sampling_rates(docs, **options).select("source", "rate").collect()
        )

    assert collect_rates() == pytest.approx({"web": 7 / 9, "books": 7 / 6, None: 7 / 3})
    assert collect_rates(
        weights={"books": 1, None: 1, "web": 0, "absent": 5}, epochs=2
    ) == {"books": 1.25, None: 5}
    assert collect_rates(exponent=0, size=lit(1)) == pytest.approx(
        {"web": 4 / 9, "books": 4, None: 2}
    )


def test_mix_matches_weights_with_poisson_counts_and_a_single_shuffle(docs):
    weights = {"web": 0.25, "books": 0.5, None: 0.25}
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, weights))
    assert (
        not re.search("Python|Arrow", get_physical_plan(mixed_df))
        and len(re.findall(r"\) Exchange", get_physical_plan(mixed_df))) == 1
    )
    rows = mixed_df.collect()
    for subset in (rows, rows[: len(rows) // 3]):
        sizes = {
            source: sum(len(row.text) + 1 for row in subset if row.source == source)
            for source in weights
        }
        proportions = {
            source: size / sum(sizes.values()) for source, size in sizes.items()
        }
        assert proportions == pytest.approx(weights, abs=0.025)
    copy_counts = Counter(row.doc_id for row in rows if row.source is None)
    assert Counter(copy_counts.values())[3] / 2_000 == pytest.approx(
        exp(-3.5) * 3.5**3 / 6, abs=0.03
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    rates = compute_sampling_rates(docs)
    cases = ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    mixes = [mix_sources(df, rates, seed).collect() for df, seed in cases]
    assert mixes[0] == mixes[1] != mixes[2]


def test_heavy_upsampling_is_batched_without_losing_copies(spark):
    rare_df = documents(spark, [(1, "rare", None, "rare", None)])
    mixed_df = mix_sources(rare_df, compute_sampling_rates(rare_df, epochs=5_000))
    copy_indices = sorted(row["copy"] for row in mixed_df.collect())
    assert (
        copy_indices == list(range(len(copy_indices)))
        and 4_700 < len(copy_indices) < 5_300
    )
    assert "hashpartitioning" in get_physical_plan(mixed_df)


@pytest.mark.parametrize(
    "settings",
    [{}, LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 2}],
    ids=["broadcast", "salted"],
)
def test_handles_edge_case_rows(spark, settings):
    edge_case_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "tags", expr("map(1, 2)")
    )
    with temporary_settings(spark, settings):
        rates = compute_sampling_rates(edge_case_df, exponent=1, epochs=12)
        rows = collect_records(mix_sources(edge_case_df, rates, numbered=False))
        assert dict(mix_sources(edge_case_df, rates).dtypes)["copy"] == "bigint"
    copy_counts = Counter(tuple(row.values())[:5] for row in rows)
    assert (
        set(copy_counts) == set(EDGE_CASE_ROWS)
        and copy_counts[EDGE_CASE_ROWS[0]] % 2 == 0
    )
    assert all(
        list(row) == edge_case_df.columns
        and {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"own"}
        for row in rows
    )


def test_handles_empty_table(spark):
    assert (
        mix_sources(
            documents(spark, []), compute_sampling_rates(documents(spark, []))
        ).collect()
        == []
    )
