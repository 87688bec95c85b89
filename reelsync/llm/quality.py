"""A quality classifier: a byte-level convolutional network, trained on a bounded sample and applied to every document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from reelsync.llm.batches import get_bytes_and_offsets, readable, with_arrow_udf_columns
from reelsync.llm.byte_network import (
    Network,
    compute_gradients,
    init_network,
    predict_proba,
)
from reelsync.llm.corpus import row_key, text_or_empty, unique_column_name
from reelsync.operators.combine import union_all
from reelsync.sources.scratch import materialise

THRESHOLD = 0.7
BATCH_SIZE_PER_CLASS = 12
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.01
# A text above this fraction of the sample's byte budget would displace others, so it is only included if budget remains.
MAX_SAMPLE_FRACTION = 1 / 16


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8192,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    step_bytes: int = 192 << 10,
    seed: int = 0,
) -> Network:
    """Train a binary classifier that predicts `labels.quality` (1 or 0) from a text's raw bytes.

    The network is trained on untruncated labelled texts, sampled by a hash of `doc_id` and limited to `max_rows` rows
    and `max_bytes` in total. The two classes are sampled alternately so that the minority class is represented, and the
    output bias is then corrected to the class prior of all labels. The shortest sampled text of each class is always
    included; a `ValueError` is raised if it exceeds half of `max_bytes`. Each of the `steps` trains on every byte of a
    mini-batch. The batch is cut short once it reaches `step_bytes`, but has at least one text per class.

    A label is used only if its id matches a document and all of its 0/1 rows agree. Duplicate documents count once and
    null texts are treated as empty. With no low-quality examples, as with empty tables, every text scores 1; with only
    low-quality examples, every text scores 0.
    """
    valid_labels = materialise(_get_consistent_labels(docs, labels))
    sample = _sample_training_data(
        docs, valid_labels, max_rows, max_bytes, seed
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    num_positive, num_negative = valid_labels.selectExpr(
        "count_if(quality = 1)", "count_if(quality = 0)"
    ).first()
    if len(sample["quality"].unique()) < bool(num_positive) + bool(num_negative):
        raise ValueError(
            f"A sample of {max_rows} rows and {max_bytes} bytes has no room for a text of each class."
        )
    network = fit(
        sample["text"].combine_chunks(),
        sample["quality"].to_numpy(),
        steps,
        step_bytes,
        seed,
    )
    return (
        network._replace(
            output_bias=network.output_bias + np.log(num_positive / num_negative)
        )
        if num_positive and num_negative
        else network
    )


def with_quality(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality, and `predicted`: 1 if `score >= threshold`, else 0.

    A null text is scored like an empty one, as a chunk of padding. Rows are processed independently, so duplicate rows
    are preserved and empty input gives empty output. Other columns pass through unchanged, including nulls, unless an
    output column of the same name overwrites them.
    """
    return _with_score(docs, network, "score").withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `with_quality` predicts to be high quality, with all columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, network, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def fit(
    texts: pa.Array, targets: np.ndarray, steps: int, step_bytes: int, seed: int
) -> Network:
    """Train with AdamW on class-balanced batches, so the resulting network assumes equal class priors."""
    rng = np.random.default_rng(seed)
    negatives = np.flatnonzero(targets == 0)
    positives = np.flatnonzero(targets == 1)
    if not len(negatives) or not len(positives):
        return init_network(rng, -np.inf if len(negatives) else np.inf)
    network = init_network(rng, 0)
    text_sizes = np.diff(get_bytes_and_offsets(texts)[1])
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [
                _sample_batch(indices, text_sizes, step_bytes / 2, rng)
                for indices in (negatives, positives)
            ]
        )
        gradients = compute_gradients(network, texts.take(batch), targets[batch])
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def _sample_batch(
    indices: np.ndarray,
    text_sizes: np.ndarray,
    target_bytes: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample row indices of one class, stopping after the first that brings the total size to `target_bytes`."""
    sampled = rng.choice(indices, BATCH_SIZE_PER_CLASS)
    return sampled[: np.searchsorted(np.cumsum(text_sizes[sampled]), target_bytes) + 1]


def _with_score(docs: DataFrame, network: Network, output_col: str) -> DataFrame:
    return with_arrow_udf_columns(
        docs,
        lambda texts: {output_col: predict_proba(network, texts)},
        f"{output_col} double",
        readable(),
    )


def _get_consistent_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, quality) for each document whose labels agree."""
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality"))
        .toDF("doc_id", "quality")
    )
    return mean_labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return the training sample as (draw, text, quality), scanning the texts once.

    Broadcasts and windows hold at most `max_rows` rows per class and never include the text.
    """
    hash_order = xxhash64(lit(seed), "doc_id"), "doc_id"
    class_samples = (
        labels.filter(col("quality") == label).orderBy(*hash_order).limit(max_rows)
        for label in (0, 1)
    )
    interleaved_rank = 2 * row_number().over(Window.orderBy(*hash_order)) + col(
        "quality"
    )
    sampled_labels = (
        union_all(df.withColumn("draw", interleaved_rank) for df in class_samples)
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    within_limit = labelled.filter(octet_length(text_or_empty()) <= max_bytes / 2)
    examples = within_limit.select(
        "draw", readable().alias("text"), "quality", row_key().alias("row")
    )
    candidates = materialise(examples.distinct())
    sizes = candidates.select(
        "draw", "row", "quality", octet_length("text").alias("bytes")
    )
    size_rank = row_number().over(Window.partitionBy("quality").orderBy("bytes", "row"))
    top_rows = (
        sizes.orderBy("draw", "row")
        .limit(max_rows)
        .withColumn("is_spare", size_rank > 1)
    )
    priority_window = Window.orderBy(
        "is_spare", col("bytes") > max_bytes * MAX_SAMPLE_FRACTION, "draw", "row"
    )
    running_totals = top_rows.withColumn("bytes", F.sum("bytes").over(priority_window))
    return candidates.join(
        broadcast(running_totals.filter(col("bytes") <= max_bytes)), "row", "left_semi"
    ).drop("row")
