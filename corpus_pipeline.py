"""Pipeline that turns raw documents into shuffled, tokenised training data.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` is the directory
containing `documents.parquet` and `labels.parquet`. Every stage handles nulls in any column, texts of any length,
duplicate rows and empty input, and passes extra columns through. Null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from reelsync.llm.bpe import Tokenizer, encode
from reelsync.llm.corpus import DOCUMENTS
from reelsync.llm.exact_dedup import drop_exact_duplicates
from reelsync.llm.mixing import mix_sources, compute_sampling_rates
from reelsync.llm.near_dedup import drop_near_duplicates
from reelsync.llm.quality import drop_low_quality
from reelsync.llm.queries import quality_model
from reelsync.sources.scratch import Scratch
from reelsync.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored 0.7 or higher by the classifier for `sf_dir`. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. A null id is kept only if the text has no other id."""
    return drop_exact_duplicates(docs, keep="largest")


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap), plus all texts with no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to a share proportional to the square root of its size, then shuffle."""
    return mix_sources(docs, compute_sampling_rates(docs), numbered=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any existing columns with those names."""
    return encode(docs, Tokenizer(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("near_dedup", dedup_nearly),
    ("mix", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is materialised as Parquet in shared scratch storage and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
