"""Entry points that run each corpus operator on a directory of tables: `query(spark, data_dir) -> DataFrame`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lower, lpad, sha2, sort_array

from reelsync.llm.bpe import Tokenizer, round_trip
from reelsync.llm.byte_network import Network
from reelsync.llm.corpus import DOCUMENTS, LABELS, is_holdout
from reelsync.llm.exact_dedup import find_exact_duplicates
from reelsync.llm.language import train_language_model, with_language
from reelsync.llm.licenses import with_licenses
from reelsync.llm.mixing import mix_sources, compute_sampling_rates
from reelsync.llm.near_dedup import NearDedupConfig, find_near_duplicates
from reelsync.llm.quality import train_quality_model, with_quality
from reelsync.llm.simhash import find_simhash_duplicates
from reelsync.sources.tables import read_table


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning its token count and digests of the token ids and decoded bytes."""
    decoded = round_trip(_read_texts(spark, data_dir), Tokenizer(spark))
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every text's language with a model trained on all documents outside the 25% holdout set."""
    model = train_language_model(
        read_table(spark, data_dir, DOCUMENTS).filter(~is_holdout())
    )
    predictions = with_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have Jaccard similarity >= 0.85, keeping the smallest id."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), NearDedupConfig(threshold=0.85)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within a Hamming distance of four."""
    groups = find_simhash_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts, keeping the largest id."""
    groups = find_exact_duplicates(_read_texts(spark, data_dir), keep="largest")
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def tempered_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share of bytes is proportional to the square root of its size."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mix_sources(docs, compute_sampling_rates(docs))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, including `modified` and `unknown`, along with each notice."""
    license_ids = sort_array(array_distinct("licenses.license")).alias("license_ids")
    return with_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", license_ids, "licenses"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text's quality with a model trained on the labels outside the 25% holdout set."""
    scored = with_quality(_read_texts(spark, data_dir), quality_model(spark, data_dir))
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", "predicted")


def quality_model(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality classifier on the documents and labels in `data_dir`, excluding holdout labels."""
    return train_quality_model(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, LABELS).filter(~is_holdout()),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
