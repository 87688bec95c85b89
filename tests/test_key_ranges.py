"""Tests that a clustered table's per-file key ranges are exact and are recorded without a full table scan."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelsync.schemas import CREDITS, GENRE_LINKS
from reelsync.session import temporary_settings
from reelsync.sources import clustered
from tests.support import LARGE_TABLE_CONF, counting_rows_read

# Synthetic keys, including deliberately invalid UTF-8 bytes.
KEY_CASES = {
    "odd": [
        b"",
        b" ",
        b"\x00",
        b"A",
        b"a",
        b"a",
        "é".encode(),
        "😀".encode(),
        b"\x80",
        b"\xff\xfe",
        None,
    ],
    "mostly null": [*[None] * 9, b"a", b"b", b"c"],
    "long": [b"a" * 5_000, b"b", b"c" * 300, b"d" * 300, b"e" * 300, b"z" * 5_000],
    "one hot key": [b"hot"] * 12,
    "only null": [None] * 3,
    "empty": [],
}


def test_scans_only_file_with_oversized_key(spark, tmp_path):
    df = spark.createDataFrame(zip([*"abcdefg", "z" * 5_000]), "key string")
    path = str(tmp_path / CREDITS.name)
    with temporary_settings(spark, LARGE_TABLE_CONF), counting_rows_read(
        spark, path
    ) as rows_read:
        clustered.write_clustered(df, path, "key")
    assert (
        0
        < rows_read.total()
        == clustered.ClusteredTable(spark, path, df.schema, "key").files[-1].rows
        < df.count()
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["one file", "several files"]
)
@pytest.mark.parametrize("case", KEY_CASES)
def test_recorded_key_ranges_match_file_contents(
    spark, tmp_path, monkeypatch, case, settings
):
    monkeypatch.setattr(clustered, "ROW_GROUP_ROWS", 2)
    df = spark.createDataFrame(
        enumerate(KEY_CASES[case]), "no int, key binary"
    ).selectExpr("no", "string(key) AS key")
    path = str(tmp_path / "a 100% odd name")
    with temporary_settings(spark, settings):
        written = clustered.write_clustered(df, path, "key")

    expected = []
    for file in sorted(Path(path).glob("*.parquet")):
        key_column = pq.read_table(file)["key"].cast(pa.binary())
        if keys := key_column.drop_null().to_pylist():
            expected.append(
                (file.name, min(keys).hex(), max(keys).hex(), len(key_column))
            )
    assert (
        clustered.ClusteredTable(spark, path, written.schema, "key").files == expected
    )
