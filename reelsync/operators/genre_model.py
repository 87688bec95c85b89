"""Genre prediction from a film's text, using multinomial naive Bayes with Dirichlet smoothing.

Training is an aggregation and scoring is a join, so the model is a DataFrame with no limit on vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from reelsync.operators.combine import union_all
from reelsync.operators.links import Links
from reelsync.operators.skew import top_n_per_group, salted_join
from reelsync.sources.scratch import Scratch, materialise

# Total pseudo-count added to each genre, distributed according to catalogue-wide word frequencies.
DEFAULT_SMOOTHING_WORDS = 10_000

# Sentinel terms that cannot occur in tokenised text. The prior term counts once per film, the length term once per word.
_PRIOR_TERM = "<film>"
_LENGTH_TERM = "<word>"


def _distinct_words() -> Column:
    """Tokenise the title and description into distinct words. Deduplicating stops a few long texts from dominating."""
    text = lower(concat_ws(" ", "title", "description"))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def train_genre_model(
    films: DataFrame,
    genre_links: Links,
    genres: DataFrame,
    smoothing_words: float = DEFAULT_SMOOTHING_WORDS,
) -> DataFrame:
    """Train on the films linked to an existing genre. Return one row per `term` with its per-genre weights."""
    labels = genre_links.of_members(genres).rows.groupBy(col("root_id").alias("id"))
    labels = labels.agg(collect_set("member_id").alias("genre_ids"))
    terms = films.join(labels, "id").select(
        explode(array_append(_distinct_words(), _PRIOR_TERM)).alias("term"), "genre_ids"
    )
    with Scratch(films.sparkSession) as scratch:
        labelled_terms = terms.select("term", explode("genre_ids").alias("genre_id"))
        counts = scratch.keep(labelled_terms.groupBy("term", "genre_id").count())
        return materialise(_compute_log_weights(counts, smoothing_words))


def _compute_log_weights(counts: DataFrame, smoothing_words: float) -> DataFrame:
    """Compute log weights per term. Unseen (word, genre) pairs get no weight; the length term accounts for them."""
    is_word = col("term") != _PRIOR_TERM
    total_words = counts.filter(is_word).agg(F.sum("count")).first()[0] or 1

    def to_log_weight(genre_count: Column) -> Column:
        pseudo_count = col("occurrences") * (smoothing_words / total_words)
        return _genre_weight_struct(
            genre_count["genre_id"], log1p(genre_count["count"] / pseudo_count)
        )

    words = counts.filter(is_word).groupBy("term")
    words = words.agg(
        F.sum("count").alias("occurrences"),
        collect_list(struct("genre_id", "count")).alias("seen"),
    )
    genre_totals = counts.groupBy("genre_id").agg(
        F.sum(when(~is_word, col("count"))).alias("films"),
        F.sum(when(is_word, col("count")).otherwise(0)).alias("words"),
    )
    sentinels = create_map(
        lit(_PRIOR_TERM),
        log("films"),
        lit(_LENGTH_TERM),
        -log1p(col("words") / smoothing_words),
    )
    by_sentinel = genre_totals.select(
        "genre_id", explode(sentinels).alias("term", "weight")
    ).groupBy("term")
    return union_all(
        [
            words.select("term", transform("seen", to_log_weight).alias("weights")),
            by_sentinel.agg(
                collect_list(
                    _genre_weight_struct(col("genre_id"), col("weight"))
                ).alias("weights")
            ),
        ]
    )


def _genre_weight_struct(genre_id: Column, weight: Column) -> Column:
    return struct(genre_id.alias("genre_id"), weight.alias("weight"))


def suggest_genres(films: DataFrame, model: DataFrame, top_n: int = 3) -> DataFrame:
    """Return (id, place, genre_id, score) for each film's most likely genres, using only its title and description.

    Scores are log odds up to a constant, so they are comparable within a film but not across films.
    """
    word_terms = transform(
        "words", lambda word: struct(word.alias("term"), lit(1).alias("times"))
    )
    sentinels = array(
        struct(lit(_PRIOR_TERM).alias("term"), lit(1).alias("times")),
        struct(lit(_LENGTH_TERM).alias("term"), size("words").alias("times")),
    )
    terms = films.select("id", _distinct_words().alias("words")).select(
        "id", inline(concat(word_terms, sentinels))
    )
    # Repartition by film before exploding the weights, so the shuffle moves one row per word, not per word and genre.
    term_weights = (
        salted_join(terms, model, "term")
        .repartition("id")
        .select("id", "times", inline("weights"))
    )
    scores = term_weights.groupBy("id", "genre_id").agg(
        F.sum(col("times") * col("weight")).alias("score")
    )
    ranked = top_n_per_group(scores, ["id"], [desc("score"), "genre_id"], top_n)
    return ranked.select("id", "place", "genre_id", "score")
