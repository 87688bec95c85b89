"""Algorithms on the bipartite graph of films and persons, with credits as edges."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, lit, size

from reelsync.catalogue import Catalogue
from reelsync.functions.names import normalized_name
from reelsync.operators.components import connected_components
from reelsync.operators.links import Links
from reelsync.operators.ordering import coded_ids
from reelsync.operators.skew import HotKeys, top_n_per_group, salted_join
from reelsync.schemas import ROLES
from reelsync.session import run_concurrently
from reelsync.sources.scratch import Scratch, materialise

# Persons credited on more films than this, such as placeholders, are not a useful signal of film similarity.
MAX_FILMS_PER_LINKING_PERSON = 200

_ITERATIONS_PER_PLAN = 10


@dataclass(frozen=True)
class _Graph:
    """`films` is (id, film); `edges` holds the distinct (film, person) pairs whose film and person both exist.

    Nodes are order-preserving integer encodings of ids. They shuffle and aggregate several times faster than UUID strings.
    """

    films: DataFrame
    edges: DataFrame


def _build_graph(catalogue: Catalogue, credits: Links) -> _Graph:
    encode_tasks = [
        partial(coded_ids, catalogue.films, "film"),
        partial(coded_ids, catalogue.persons, "person"),
    ]
    films, persons = run_concurrently(catalogue.films.sparkSession, encode_tasks)
    return _Graph(
        films,
        credits.join_members(persons)
        .join_roots(films)
        .rows.select("film", "person")
        .distinct(),
    )


def related_films(
    catalogue: Catalogue, top_n: int = 5, max_films: int = MAX_FILMS_PER_LINKING_PERSON
) -> DataFrame:
    """Return (id, place, related_id, shared_persons) for the films sharing the most cast and crew with each film.

    Persons with more than `max_films` films are excluded, so each credit pairs with fewer than `max_films` others and
    the cost is linear in the number of credits. Collecting `max_films + 1` films per person is enough to detect them.
    """
    graph = _build_graph(catalogue, catalogue.credits.in_roles(*ROLES))
    capped_edges = top_n_per_group(graph.edges, ["person"], ["film"], max_films + 1)
    films_by_person = capped_edges.groupBy("person").agg(
        collect_list("film").alias("films")
    )
    eligible_persons = films_by_person.filter(size("films").between(2, max_films))
    film_pairs = eligible_persons.selectExpr(
        "explode(films) AS film", "films"
    ).selectExpr("film", "explode(films) AS related")
    pair_counts = (
        film_pairs.filter("film != related")
        .groupBy("film", "related")
        .agg(count("*").alias("shared_persons"))
    )
    ranked = top_n_per_group(
        pair_counts, ["film"], [desc("shared_persons"), "related"], top_n
    )
    decoded = ranked.join(graph.films, "film").join(
        graph.films.toDF("related_id", "related"), "related"
    )
    return decoded.select("id", "place", "related_id", "shared_persons")


def compute_film_rank(
    catalogue: Catalogue, iterations: int = 10, base_score: float = 0.15
) -> DataFrame:
    """Return (id, persons, score) for every film, using unnormalised PageRank over films and their cast and crew.

    The graph is bipartite, so each side's scores depend only on the other side's previous scores. Each iteration
    therefore computes only the side that the result needs, and the edges are shuffled once per side.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1.")
    graph = _build_graph(catalogue, catalogue.credits.in_roles(*ROLES))
    edges = materialise(graph.edges)
    hot_keys = {side: HotKeys(edges, side) for side in ("film", "person")}
    src_col, dst_col = ("person", "film") if iterations % 2 else ("film", "person")
    degree = count("*").alias("degree")
    score = (base_score + (1 - base_score) * F.sum("share")).alias("score")

    scores = edges.groupBy(src_col).agg(degree, lit(1.0).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialise(scores)
        contributions = scores.selectExpr(src_col, "score / degree AS share")
        scores = (
            salted_join(edges, contributions, src_col, hot=hot_keys[src_col])
            .groupBy(dst_col)
            .agg(degree, score)
        )
        src_col, dst_col = dst_col, src_col

    film_scores = graph.films.join(scores, "film", "left").fillna(
        {"degree": 0, "score": base_score}
    )
    return film_scores.selectExpr("id", "degree AS persons", "score")


def compute_rebuild_groups(catalogue: Catalogue) -> DataFrame:
    """Return (id, group_id, group_size) for every film. Films in different groups share no person in any role."""
    graph = _build_graph(catalogue, catalogue.credits)
    groups = _components_by_shared_keys(
        graph.films.toDF("id", "node"), graph.edges.toDF("node", "person"), "person"
    )
    return groups.selectExpr("id", "component AS group_id", "size AS group_size")


def find_duplicate_persons(catalogue: Catalogue) -> DataFrame:
    """Return (id, canonical_id, cluster_size) for every person.

    Two ids are duplicates if their names match and they are credited on the same film; a name match alone is not
    enough. Matches are clustered transitively. Only persons with a non-unique name are joined to the credits.
    """
    with Scratch(catalogue.persons.sparkSession) as scratch:
        names = scratch.keep(
            catalogue.persons.select("id", normalized_name().alias("name")).filter(
                "name != ''"
            )
        )
        candidates = salted_join(
            names,
            names.groupBy("name").count().filter("count > 1"),
            "name",
            "left_semi",
        )
        credits = catalogue.credits.join_members(
            scratch.keep_if_large(candidates)
        ).of_roots(catalogue.films)
        memberships = credits.rows.selectExpr("member_id AS node", "root_id", "name")
        clusters = _components_by_shared_keys(
            catalogue.persons.selectExpr("id", "id AS node"),
            memberships,
            "root_id",
            "name",
        )
    return clusters.selectExpr(
        "id", "component AS canonical_id", "size AS cluster_size"
    )


def _components_by_shared_keys(
    nodes: DataFrame, memberships: DataFrame, *keys: str
) -> DataFrame:
    """Compute connected components, treating nodes with equal values in `keys` as connected.

    Each node gets an edge only to the smallest node in its group, which yields the same components as all pairs would.
    """
    with Scratch(nodes.sparkSession) as scratch:
        memberships = scratch.keep(memberships)
        groups = memberships.groupBy(*keys).agg(
            F.min("node").alias("one"), F.max("node").alias("last")
        )
        star_edges = salted_join(memberships, groups.filter("one != last"), keys)
        return connected_components(
            nodes, star_edges.selectExpr("one", "node AS other")
        )
