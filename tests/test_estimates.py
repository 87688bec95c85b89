"""Tests that sketches stay within their error bounds and models beat their baselines on held-out films."""

import math
from collections import Counter, defaultdict

import pytest

from reelsync import schemas
from reelsync.operators import sketches
from reelsync.operators.links import Links
from reelsync.queries import estimates
from reelsync.session import temporary_settings
from tests import awkward
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_records,
    run_sql,
    write_tables,
)

IS_TRAINING_SQL = "coalesce(created < TIMESTAMPTZ '2023-01-01 00:00:00+00', false)"
RATINGS_SQL = f"""
SELECT id, CASE WHEN rating BETWEEN 0 AND 10 THEN rating END AS usable, {IS_TRAINING_SQL} AND usable IS NOT NULL AS trains
FROM movies_filmwork
"""
LABELS_SQL = f"""
SELECT DISTINCT f.id, genre_id, {IS_TRAINING_SQL} AS trains
FROM movies_filmwork f JOIN movies_genrefilmwork ON film_work_id = f.id JOIN movies_genre g ON g.id = genre_id
"""


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact(statement: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]


def assert_frequent_item_estimates(estimated_rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    rows_by_id = {row.id: row for row in estimated_rows}
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        rows_by_id
    )
    for key, row in rows_by_id.items():
        assert row.total_rows == total and exact_counts[key] >= 0.005 * total
        assert abs(row.link_rows - exact_counts[key]) <= 0.005 * total


def test_frequent_members_near_thresholds_among_many_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_MERGE", 4)
    key_expr = "CASE WHEN id < 2000 THEN 'hot' WHEN id % 200 = 0 THEN 'warm' ELSE string(id) END AS member"
    df = spark.range(200_000, numPartitions=16).selectExpr("id", key_expr)
    estimated_rows = sketches.find_frequent_members(
        Links.of(df, "id", "member")
    ).collect()
    assert_frequent_item_estimates(
        estimated_rows, dict(df.groupBy("member").count().collect())
    )


def test_source_too_large_to_broadcast_is_shuffled_as_hashes_only(spark):
    index_df = spark.range(100_000).selectExpr("string(id) AS id")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        orphans_df = sketches.find_approx_orphans(
            index_df, index_df.filter("int(id) < 50000")
        )
        plan = get_physical_plan(orphans_df)
        assert (
            "Broadcast" not in plan
            and "Aggregate" not in plan
            and "Exchange\nInput [1]: [id_hash#" in plan
        )
        orphan_ids = [int(row.id) for row in orphans_df.collect()]
    assert min(orphan_ids) >= 50_000 and len(orphan_ids) >= 0.999 * 50_000


def test_genre_suggestions(spark, folder):
    labels = exact(LABELS_SQL, folder)
    training_genre_counts = Counter(
        genre for _, genre, is_training in labels if is_training
    )
    suggestions = defaultdict(list)
    for row in sorted(estimates.genre_suggestions(spark, folder).collect()):
        suggestions[row.id].append(row)

    held_out_films = exact(
        f"SELECT id FROM movies_filmwork WHERE NOT {IS_TRAINING_SQL}", folder
    )
    assert set(suggestions) == {film for (film,) in held_out_films}
    for rows in suggestions.values():
        _, ranks, genres, scores = zip(*rows, strict=True)
        assert ranks == (1, 2, 3)[: len(training_genre_counts)] and len(
            set(genres) & set(training_genre_counts)
        ) == len(ranks)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )

    if len({film for film, _, is_training in labels if is_training}) >= 5_000:
        held_out_labels = {
            (film, genre) for film, genre, is_training in labels if not is_training
        }
        films, ((baseline_genre, _),) = {
            film for film, _ in held_out_labels
        }, training_genre_counts.most_common(1)
        num_correct = sum(
            (film, suggestions[film][0].genre_id) in held_out_labels for film in films
        )
        gain = num_correct - sum(
            (film, baseline_genre) in held_out_labels for film in films
        )
        assert gain / len(films) >= 0.2


def test_rating_estimates(spark, folder):
    films = exact(RATINGS_SQL, folder)
    rows = collect_records(estimates.rating_estimates(spark, folder))
    assert sorted((row["id"], row["rating"]) for row in rows) == sorted(
        film[:2] for film in films if not film[2]
    )
    assert all(0 <= row["estimate"] <= 10 for row in rows)

    if (
        len(
            training_ratings := [
                rating for _, rating, is_training in films if is_training
            ]
        )
        >= 5_000
    ):
        rated_rows = [row for row in rows if row["rating"] is not None]
        mean = sum(training_ratings) / len(training_ratings)
        error = math.hypot(*(row["rating"] - row["estimate"] for row in rated_rows))
        assert error <= 0.85 * math.hypot(*(row["rating"] - mean for row in rated_rows))


def test_models_do_not_leak_held_out_labels(spark, awkward_dir, source):
    held_out_ids = {"f3", "f4", "f5", "f7"}
    films = [
        (*film[:3], 1.0, *film[4:]) if film[0] in held_out_ids else film
        for film in awkward.FILMS
    ]
    links = [link for link in awkward.GENRE_LINKS if link[0] not in held_out_ids]
    write_tables(source, {schemas.FILMS: films, schemas.GENRE_LINKS: links})
    for query in (estimates.genre_suggestions, estimates.rating_estimates):
        assert_rows_equal(
            query(spark, source).drop("rating"),
            query(spark, awkward_dir).drop("rating"),
        )


def test_empty_training_set(spark, source):
    write_tables(source, {schemas.FILMS: [awkward.FILMS[3]]})
    assert estimates.rating_estimates(spark, source).collect() == [("f4", 7.0, 5.0)]
    assert estimates.genre_suggestions(spark, source).isEmpty()
