"""Document enrichment, search boost and deduplication queries based on credits and genre links."""

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import enrichment, network
from reelsync.sources.tables import read_catalogue


def person_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build person documents with film counts by role and each person's ten newest films."""
    return enrichment.build_filmographies(read_catalogue(spark, data_dir))


def genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build genre documents with the film count, mean rating and ten top-rated films."""
    return enrichment.build_genre_profiles(read_catalogue(spark, data_dir))


def related_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related films for each film, ranked by shared cast and crew."""
    return network.related_films(read_catalogue(spark, data_dir))


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every person a canonical id shared by all of their likely duplicate records."""
    return network.find_duplicate_persons(read_catalogue(spark, data_dir))


def rebuild_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into connected components by shared persons, so each can be migrated or rebuilt independently."""
    return network.compute_rebuild_groups(read_catalogue(spark, data_dir))


def film_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each film by PageRank over the film-person graph, for use as a search boost field."""
    return network.compute_film_rank(read_catalogue(spark, data_dir))
