"""Per-table sync watermarks, and the cutoffs from which the next incremental run reads."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from reelsync.functions.timestamps import LOCAL_ZONE
from reelsync.schemas import ENTITIES, Entity

# A row can become visible after its `modified` timestamp, so each run reads this far behind its watermarks.
DEFAULT_LOOKBACK = timedelta(hours=3)

# The maximum `modified` synced per table. None: the table was synced but had no timestamps. Missing key: never synced.
Watermarks = Mapping[Entity, datetime | None]
# Rows modified strictly after their table's cutoff count as changed. None: every row with a timestamp counts as changed.
Cutoffs = Mapping[Entity, datetime | None]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def has_all_watermarks(watermarks: Watermarks) -> bool:
    """Return whether every table has been synced before. If not, the next run must be a full sync."""
    return all(entity in watermarks for entity in ENTITIES)


def compute_cutoffs(
    watermarks: Watermarks, lookback: timedelta = DEFAULT_LOOKBACK
) -> Cutoffs:
    if lookback < timedelta(0):
        raise ValueError("A negative lookback would skip changes.")
    return {
        entity: None if watermark is None else watermark.astimezone(UTC) - lookback
        for entity, watermark in watermarks.items()
    }


def parse_instant(text: str, zone: str = LOCAL_ZONE) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime. A string without an offset is read as local time in `zone`."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))
    ).astimezone(UTC)


def instant_from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime.

    Timestamps are collected from Spark as integers because a collected timestamp would be in the driver's local time.
    """
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
