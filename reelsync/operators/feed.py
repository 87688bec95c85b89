"""Process the change feed, whose events identify changed keys and are delivered at least once, in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from reelsync.catalogue import Catalogue
from reelsync.functions.timestamps import (
    LOCAL_ZONE,
    MICROS_PER_SECOND,
    local_instant,
    micros_between,
    offset_instant,
    classify_timestamp_format,
    utc_text,
)
from reelsync.operators.combine import union_all
from reelsync.operators.ordering import RunningAggregate, add_running_aggregates
from reelsync.operators.skew import last_per_group
from reelsync.schemas import DIMENSIONS, ENTITIES, FILM, Entity
from reelsync.sources.scratch import Scratch

# Entities whose events have a film id as `row_id`.
FILM_EVENT_ENTITIES = ("film", "credit", "genre_link")
# Sort key that determines a row's latest event. A null `changed_at` sorts earliest.
EVENT_ORDER = ("changed_at", "change_id")
CANDIDATE_LOOKBACK_SECONDS = (0, 60, 3_600, 10_800, 86_400)


def get_changed_ids(events: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct `id`s referenced by the events for one entity."""
    entity_events = events.filter(
        (col("entity") == entity.name) & col("row_id").isNotNull()
    )
    return entity_events.select(col("row_id").alias("id")).distinct()


def get_affected_ids(events: DataFrame, entity: Entity) -> DataFrame:
    """Like `get_changed_ids`, but for films also include ids referenced by credit and genre link events."""
    target_entity = when(col("entity").isin(*FILM_EVENT_ENTITIES), FILM.name).otherwise(
        col("entity")
    )
    return get_changed_ids(events.withColumn("entity", target_entity), entity)


def fan_out_to_films(
    events: DataFrame, catalogue: Catalogue, scratch: Scratch | None = None
) -> DataFrame:
    """Pair each event with the `id` of every film it affects, once per link row. The films need not exist.

    Deduplicate events by (entity, row_id) first. Otherwise, a person with many events and many films produces the
    Cartesian product of the two.
    """
    film_events = events.filter(col("entity").isin(*FILM_EVENT_ENTITIES)).withColumn(
        "id", col("row_id")
    )

    def fan_out_dimension(dimension: Entity) -> DataFrame:
        dimension_events = events.filter(
            col("entity") == dimension.name
        ).withColumnRenamed("row_id", "id")
        linked = catalogue.links_to(dimension, dimension_events, scratch).rows
        return linked.withColumnsRenamed({"member_id": "row_id", "root_id": "id"}).drop(
            "role"
        )

    return union_all([film_events, *map(fan_out_dimension, DIMENSIONS)]).filter(
        "id IS NOT NULL"
    )


def get_deleted_film_ids(events: DataFrame) -> DataFrame:
    """Return the `id` of each film whose latest event is a delete. Films reinserted after a delete are excluded."""
    film_events = events.filter(
        (col("entity") == FILM.name) & col("row_id").isNotNull()
    )
    latest = last_per_group(film_events, ["row_id"], EVENT_ORDER)
    return latest.filter("op = 'delete'").select(col("row_id").alias("id"))


def parse_prior_timestamps(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse each event's `prior_modified` into (change_id, form, instant, utc_text). Unparseable values yield nulls."""
    raw_timestamp = col("prior_modified")
    instant = coalesce(
        offset_instant(raw_timestamp), local_instant(raw_timestamp, zone)
    )
    deduplicated = events.select("change_id", raw_timestamp).distinct()
    parsed = deduplicated.select(
        "change_id",
        classify_timestamp_format(raw_timestamp, zone).alias("form"),
        instant.alias("instant"),
    )
    return parsed.withColumn("utc_text", utc_text("instant"))


def find_changes_without_events(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the (entity, id, modified) rows that have no event at or after their `modified` time."""
    last_event_times = events.groupBy("entity", col("row_id").alias("id")).agg(
        F.max("changed_at").alias("last_notice_at")
    )
    joined = changes.join(last_event_times, ["entity", "id"], "left")
    return joined.filter("last_notice_at IS NULL OR last_notice_at < modified")


def count_lookback_misses(
    events: DataFrame, lookback_seconds: Sequence[int] = CANDIDATE_LOOKBACK_SECONDS
) -> DataFrame:
    """Per entity and candidate lookback window, count the events and rows whose logging delay exceeds the window."""
    delay = micros_between("changed_at", "logged_at").alias("delay")
    deduplicated = (
        events.filter("changed_at IS NOT NULL")
        .select("change_id", "entity", "row_id", delay)
        .distinct()
    )
    miss_counts = [
        count_if(col("delay") > seconds * MICROS_PER_SECOND)
        for seconds in lookback_seconds
    ]
    per_row = deduplicated.groupBy("entity", "row_id").agg(
        count("*").alias("notices"), array(*miss_counts).alias("missed")
    )
    lookback_stats = [
        struct(
            lit(seconds).alias("lookback_seconds"),
            F.sum("notices").alias("notices"),
            F.sum(col("missed")[position]).alias("missed"),
            count(when(col("missed")[position] > 0, col("row_id"))).alias(
                "missed_rows"
            ),
        )
        for position, seconds in enumerate(lookback_seconds)
    ]
    per_entity = per_row.groupBy("entity").agg(
        array(*lookback_stats).alias("candidates")
    )
    return per_entity.select("entity", inline("candidates"))


def sync_lag(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute the lag from each film, person and genre event to its document's first write at or after the change.

    `writes` is (index_name, id, sent_at). A regular join would pair every event for a document with every write of
    it, so this does a forward as-of join instead: both are unioned into one timeline and each event takes the next
    write.
    """
    entity_to_index = create_map(
        *(lit(name) for entity in ENTITIES for name in (entity.name, entity.index_name))
    )
    changes = events.select(
        try_element_at(entity_to_index, "entity").alias("index_name"),
        col("row_id").alias("id"),
        col("changed_at").alias("at"),
        "change_id",
        "entity",
    )
    writes = writes.select("index_name", "id", col("sent_at").alias("at"), "sent_at")
    timeline = changes.unionByName(writes, allowMissingColumns=True).dropna(
        subset=["index_name", "id", "at"]
    )
    # On timestamp ties, an event sorts before the write because its `sent_at` is null.
    with_next_write = add_running_aggregates(
        timeline.distinct(),
        keys=["index_name", "id"],
        order=["at", "sent_at", "change_id"],
        indexed_at=RunningAggregate(F.min, col("sent_at"), over_later_rows=True),
    )
    return with_next_write.filter("change_id IS NOT NULL").select(
        "change_id",
        "entity",
        col("id").alias("row_id"),
        col("at").alias("changed_at"),
        "indexed_at",
        micros_between("at", "indexed_at").alias("lag_micros"),
    )
