"""Rating estimation from a film's type, genres, cast and crew.

Each categorical value (trait) is target-encoded as the leave-one-out deviation of its rated films from the global
mean. A ridge regression then fits one weight for each of the five feature kinds.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from reelsync.operators.combine import union_all
from reelsync.operators.enrichment import MAX_RATING, MIN_RATING
from reelsync.operators.links import Links
from reelsync.operators.skew import salted_join
from reelsync.schemas import ROLES
from reelsync.sources.scratch import Scratch, materialise

_FEATURE_KINDS = ("type", "genre", *ROLES)
# Smoothing pseudo-count: each trait gets this many extra films at the mean rating, shrinking rare traits towards the mean.
_PRIOR_FILMS = 3
_RIDGE_PENALTY = 10.0


def estimate_ratings(films: DataFrame, genre_links: Links, credits: Links) -> DataFrame:
    """Return (id, estimate) for each unrated film. `films` has the columns (id, type, known_rating)."""
    unrated = films.filter("known_rating IS NULL").select("id")
    mean = films.agg(avg("known_rating")).first()[0]
    if mean is None:
        return unrated.withColumn("estimate", lit((MIN_RATING + MAX_RATING) / 2))

    deviations = films.select(
        "id", "type", (col("known_rating") - mean).alias("deviation")
    )
    with Scratch(films.sparkSession) as scratch:
        features = materialise(
            _build_features(
                scratch.keep(_extract_traits(deviations, genre_links, credits))
            )
        )
    weights = _fit_ridge_regression(features.filter("deviation IS NOT NULL"))
    estimate = sum(
        (weight * coalesce(kind, lit(0.0)) for kind, weight in weights.items()),
        lit(mean),
    )
    clamped_estimate = least(greatest(estimate, lit(MIN_RATING)), lit(MAX_RATING))
    return unrated.join(features, "id", "left").select(
        "id", clamped_estimate.alias("estimate")
    )


def _extract_traits(films: DataFrame, genre_links: Links, credits: Links) -> DataFrame:
    """Return one (id, kind, trait, deviation) row per film and distinct trait. Traits are identified by hash."""

    def extract_link_traits(links: Links, kind_expr: str) -> DataFrame:
        traits = links.rows.filter("member_id IS NOT NULL").selectExpr(
            "root_id", f"{kind_expr} AS kind", "member_id"
        )
        distinct_traits = traits.select(
            "root_id", "kind", xxhash64("kind", "member_id").alias("trait")
        ).distinct()
        film_traits = links.with_rows(distinct_traits).join_roots(
            films.select("id", "deviation")
        )
        return film_traits.rows.withColumnRenamed("root_id", "id")

    types = films.filter("type IS NOT NULL").selectExpr(
        "id", "'type' AS kind", "xxhash64(type) AS trait", "deviation"
    )
    return union_all(
        [
            types,
            extract_link_traits(genre_links, "'genre'"),
            extract_link_traits(credits.in_roles(*ROLES), "role"),
        ]
    )


def _build_features(traits: DataFrame) -> DataFrame:
    """Compute each film's mean target encoding per feature kind, leaving out the film's own rating."""
    totals = traits.groupBy("trait").agg(
        F.sum("deviation").alias("total"), count("deviation").alias("rated")
    )
    encoding = expr(
        f"(coalesce(total, 0) - coalesce(deviation, 0)) / (rated - nvl2(deviation, 1, 0) + {_PRIOR_FILMS})"
    )
    means = [
        coalesce(avg(when(col("kind") == kind, encoding)), lit(0.0)).alias(kind)
        for kind in _FEATURE_KINDS
    ]
    traits_with_totals = salted_join(traits, totals, "trait")
    return traits_with_totals.groupBy("id").agg(
        F.max("deviation").alias("deviation"), *means
    )


def _fit_ridge_regression(features: DataFrame) -> dict[str, float]:
    """Fit one weight per feature kind. Spark sums the normal equations in one pass; the driver solves the 5x5 system."""
    columns = [*_FEATURE_KINDS, "deviation"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = features.agg(
        *(F.sum(col(columns[i]) * col(columns[j])) for i, j in pairs)
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    weights = np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURE_KINDS)),
        moments[:-1, -1],
    )
    return dict(zip(_FEATURE_KINDS, weights.tolist(), strict=True))
