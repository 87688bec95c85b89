"""Helpers for building small tables and comparing results."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reelsync.schemas import Table
from reelsync.session import temporary_settings

# Disable automatic broadcast joins and AQE partition coalescing so small test tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path | str, tables: Mapping[Table, Iterable[tuple]]) -> str:
    for table, rows in tables.items():
        write_rows(Path(folder, f"{table.name}.parquet"), table, rows)
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    return value


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas (column names, order and types) and the rows match, ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    actual_rows, expected_rows = (
        Counter(map(_normalise_value, table.to_pylist())) for table in tables
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, {len(missing)} missing: {extra[:3]} / {missing[:3]}"


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    """Return a dict mapping each id to its record, or to the value of `column` if given."""
    return {
        record["id"]: record[column] if column else record
        for record in collect_records(df)
    }


def as_sent(document: dict) -> dict:
    """Convert a film document to the payload the search index should receive."""
    timestamps = {
        name: document[name] and document[name].isoformat(" ")
        for name in ("created", "modified")
    }
    is_finite = document["rating"] is not None and math.isfinite(document["rating"])
    return document | timestamps | {"rating": document["rating"] if is_finite else None}


def to_ndjson(*lines: dict | str) -> str:
    return "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, name: str, on_call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise `Stop` on its nth call, before the original runs."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == on_call:
            raise Stop
        return original(*args, **kwargs)

    setattr(owner, name, wrapper)
    try:
        yield
    finally:
        setattr(owner, name, original)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def _capture_execution_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the ids of the SQL executions run in the block. The yielded list is populated on exit."""
    execution_ids = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    baseline_id = get_last_execution_id()
    yield execution_ids
    execution_ids += range(baseline_id + 1, get_last_execution_id() + 1)


@contextmanager
def counting_scans(spark: SparkSession) -> Iterator[Counter]:
    """Count the Parquet scans planned per table in the block. The yielded counter is populated on exit."""
    scan_counts = Counter()
    status_store = spark._jsparkSession.sharedState().statusStore()
    with _capture_execution_ids(spark) as execution_ids:
        yield scan_counts
    for execution_id in execution_ids:
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        tree, _, details = plan.rpartition("== Initial Plan ==")[2].partition("\n\n")
        for node_id in re.findall(r"Scan parquet +\((\d+)\)", tree):
            location = re.search(
                rf"^\({node_id}\) Scan.*?^Location: ([^\n]*)",
                details,
                re.MULTILINE | re.DOTALL,
            )[1]
            scan_counts.update(re.findall(r"(\w+)\.parquet\]", location))


@contextmanager
def counting_rows_read(spark: SparkSession, source: str) -> Iterator[Counter]:
    """Count the rows read per catalogue table by scans that mention `source`. The counter is populated on exit."""
    row_counts = Counter()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    with temporary_settings(
        spark, {"spark.sql.maxMetadataStringLength": 1_000}
    ), _capture_execution_ids(spark) as execution_ids:
        yield row_counts
    for execution_id in execution_ids:
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString("\n"),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            table_match = (
                node.name().startswith("Scan")
                and source in node.desc()
                and re.search(r"movies_\w+", node.desc())
            )
            if table_match:
                (rows_metric,) = (
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                formatted_count = metric_values.get(
                    str(rows_metric.accumulatorId()), "0"
                )
                row_counts[table_match[0]] += int(formatted_count.replace(",", ""))
