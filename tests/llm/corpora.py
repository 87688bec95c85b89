"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelsync.llm.corpus import DOCUMENTS
from reelsync.sources.scratch import materialise
from tests.support import collect_records

SYLLABLES = ("ta", "ne", "ro", "mi", "ku", "sel", "an", "dor", "ve", "li", "po", "ser")


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Over 1 MB, which exceeds the block size of every operator.
LONG_TEXT = generate_text(0, 200_000)
PLAIN_TEXT = generate_text(1, 60)

EDGE_CASE_ROWS = [
    (1, PLAIN_TEXT, "aa", "web", len(PLAIN_TEXT)),
    (1, PLAIN_TEXT, "aa", "web", len(PLAIN_TEXT)),
    (2, PLAIN_TEXT, None, None, None),
    (3, None, "aa", "web", 7),
    (4, "", "bb", "books", 0),
    (5, " \t\n", "bb", None, 3),
    (6, LONG_TEXT, "aa", "books", None),
    (7, "one id", "aa", "web", 6),
    (7, "two texts \x00 😀", "bb", "web", 13),
    (None, "no id", "aa", "web", 5),
    (None, None, None, None, None),
]

# Names that collide (case-insensitively) with operators' output or temporary columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "results",
        "_results",
        "ROW",
        "place",
        "score",
        "fingerprint",
        "token_ids",
        "lang_pred",
        "secrets",
        "licenses",
    ),
    *(
        "kept",
        "digest",
        "node",
        "rate",
        "copies",
        "lot",
        "copy",
        "source_key",
        "size",
        "_salt",
        "a.b",
        "c`d",
    ),
    *("runs", "collapsed", "leader", "leaf", "tree", "key", "proof"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return materialise(spark.createDataFrame(list(rows), DOCUMENTS.schema).coalesce(3))


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, using each text's index as its `doc_id`."""
    return documents(
        spark, ((doc_id, text, None, None, None) for doc_id, text in enumerate(values))
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            collect_records(df.select("doc_id", column)), key=lambda row: row["doc_id"]
        )
    ]
