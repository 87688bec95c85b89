"""Data quality checks for link table errors that document aggregation silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from reelsync.catalogue import Catalogue
from reelsync.operators.combine import union_with_label
from reelsync.operators.documents import get_credited_names
from reelsync.operators.skew import salted_join
from reelsync.schemas import GENRE, PERSON, ROLES, Entity
from reelsync.sources.scratch import materialise

# Link table labels used in reports.
LINK_KINDS = {PERSON: "credit", GENRE: "genre_link"}


def validate_links(catalogue: Catalogue) -> DataFrame:
    """Return each distinct link in both tables with its row count (`copies`) and first `problem`, or null if valid."""

    def check_references(dimension: Entity) -> DataFrame:
        links = catalogue.links(dimension)
        link_counts = links.with_rows(
            links.rows.groupBy("root_id", "member_id", "role").agg(
                count("*").alias("copies")
            )
        )
        films = catalogue.films.selectExpr("id", "true AS film_found")
        members = catalogue.rows(dimension).selectExpr("id", "true AS member_found")
        return link_counts.join_roots(films, "left").join_members(members, "left").rows

    problem = (
        when(isnull("root_id") | isnull("member_id"), "null_key")
        .when(isnull("film_found"), "unknown_film")
        .when(isnull("member_found"), "unknown_member")
        .when(col("copies") > 1, "repeated")
    )
    links = union_with_label(
        "link_table",
        {kind: check_references(dimension) for dimension, kind in LINK_KINDS.items()},
    )
    return links.select(
        "link_table",
        col("root_id").alias("film_work_id"),
        "member_id",
        "role",
        "copies",
        problem.alias("problem"),
    )


def find_dropped_credits(catalogue: Catalogue) -> DataFrame:
    """Return the distinct credits missing from the documents of existing films, each with the first matching `reason`.

    For reason 'namesake', `kept_id` is the person with the same name who appears in the document instead.
    """
    persons = get_credited_names(catalogue.persons).withColumn(
        "person_found", lit(True)
    )
    reason = (
        when(isnull("person_found"), "unknown_person")
        .when(isnull("role") | ~col("role").isin(*ROLES), "other_role")
        .when(isnull("name"), "null_name")
    )
    credits = materialise(
        catalogue.credits.join_members(persons, "left").rows.withColumn(
            "reason", reason
        )
    )

    valid_credits = credits.filter("reason IS NULL")
    dedup_keys = ["root_id", "role", "name"]
    id_ranges = valid_credits.groupBy(dedup_keys).agg(
        F.min("member_id").alias("kept_id"), F.max("member_id").alias("last_id")
    )
    name_collisions = salted_join(
        valid_credits, materialise(id_ranges.filter("kept_id != last_id")), dedup_keys
    )
    duplicates = name_collisions.filter("member_id != kept_id").withColumn(
        "reason", lit("namesake")
    )

    dropped = credits.filter("reason IS NOT NULL").unionByName(
        duplicates, allowMissingColumns=True
    )
    distinct_dropped = dropped.select(
        "root_id", "member_id", "role", "reason", "kept_id"
    ).distinct()
    dropped_links = catalogue.credits.with_rows(distinct_dropped).join_roots(
        catalogue.films.select("id")
    )
    return dropped_links.rows.withColumnsRenamed(
        {"root_id": "film_work_id", "member_id": "person_id"}
    )
