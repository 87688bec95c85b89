"""Mix sources to target weights using Poisson sampling.

To reach its target share of the mix, each source is upsampled or downsampled at a mean rate. Each document's copy count
is drawn from a Poisson distribution with that mean. The draw is derived from a hash of the document, so no task needs
to see an entire source and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from reelsync.llm.corpus import row_key, text_or_empty
from reelsync.operators.skew import salted_join
from reelsync.sources.scratch import materialise

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_BATCH = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return (source, size, share, rate), where `rate` is the sampling rate a source needs to reach its target share.

    Shares are proportional to `weights`, and unlisted sources get no share. Without `weights`, they are proportional to
    source size raised to `exponent`, which downweights large sources. The mix is `epochs` times the total size of its
    sources. Source size is the sum of `size`, by default the text's byte length plus one for a separator, so null and
    empty texts also count. A null source is treated like any other. The share of an absent or zero-size source is
    redistributed. Duplicate rows each count, extra columns are ignored, and empty input returns no rows.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative.")
    size = octet_length(text_or_empty()) + 1 if size is None else size
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size")).filter("size > 0")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        positive_weights = [
            (source, float(weight)) for source, weight in weights.items() if weight
        ]
        weights_df = docs.sparkSession.createDataFrame(
            positive_weights, "name string, weight double"
        )
        weighted = sizes.join(weights_df, col("source").eqNullSafe(col("name")))
    weighted = materialise(weighted.select("source", "size", "weight"))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    shares = weighted.select(
        "source", "size", (col("weight") / lit(total_weight)).alias("share")
    )
    return shares.withColumn(
        "rate", col("share") * epochs * lit(total_size) / col("size")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document a Poisson number of times, with its source's `rate` as the mean, and shuffle the result.

    The output is globally sorted by `shuffle_key`, and `copy` is the zero-based copy index. Both replace existing
    columns of the same name, or are not added if `numbered` is false. All other columns pass through, including nulls.
    Sources without a rate are dropped. Sampling depends on ID and text, either of which may be null, so duplicate rows
    get the same copy count and shuffle keys, and their copies end up adjacent in the output. Deduplicate first if that
    matters. Empty input returns no rows.
    """
    # Wrap the join key in a struct for null-safe equality.
    source_key = struct("source").alias("source")
    payload = docs.drop("copy", "shuffle_key") if numbered else docs
    packed = payload.select(
        source_key,
        xxhash64(lit(seed), row_key()).alias("draw"),
        struct("*").alias("doc"),
    )
    with_rates = salted_join(
        packed, rates.select(source_key, "rate").filter("rate > 0"), "source"
    )
    sampled = with_rates.withColumn(
        "copies", poisson_quantile(_bits_to_uniform(col("draw")), col("rate"))
    )
    batches = sampled.withColumn(
        "lot",
        expr(
            f"explode(if(copies > 0, sequence(0, copies - 1, {COPIES_PER_BATCH}), NULL))"
        ),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(col("rate") > COPIES_PER_BATCH).isEmpty():
        batches = batches.repartition(num_partitions, "draw", "lot")
    copy_index = expr(
        f"explode(sequence(lot, least(lot + {COPIES_PER_BATCH}, copies) - 1)) AS copy"
    )
    shuffle_key = shiftrightunsigned(xxhash64("draw", "copy"), 1).alias("shuffle_key")
    replicated = batches.select("doc", "draw", copy_index).select(
        "doc", "copy", shuffle_key
    )

    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass over the texts.
    partition_id = floor(
        _bits_to_uniform(shiftleft("shuffle_key", 1)) * num_partitions
    ).cast("int")
    shuffled = replicated.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    return (
        shuffled.select("doc.*", "copy", "shuffle_key")
        if numbered
        else shuffled.select("doc.*")
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `uniform`. `mean` must be positive.

    Terms are computed in log space because the first ones underflow for a mean above 745. The sum stops ten standard
    deviations above the mean, where the remaining tail probability is negligible in double precision.
    """

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("below"), count.alias("count")
        )

    def add_term(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        return make_state(
            acc["log_term"] + log(mean / next_count),
            cdf,
            acc["count"] + (cdf <= uniform).cast("long"),
        )

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 10))
    initial_state = make_state(-mean.cast("double"), lit(0.0), lit(0).cast("long"))
    return aggregate(counts, initial_state, add_term, lambda acc: acc["count"])


def _bits_to_uniform(bits: Column) -> Column:
    """Map the high 48 bits of a 64-bit integer to a fraction in [0, 1)."""
    return shiftrightunsigned(bits, 16) / 2**48
