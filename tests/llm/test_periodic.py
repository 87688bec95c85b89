import random
import re
from itertools import groupby

import pytest

from reelsync.llm.periodic import most_repeated_run, with_periodic_runs
from tests.llm.corpora import collect_ordered_by_id, texts


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list[str], min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, pairs in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(pairs)) + period
            if is_equal and length >= max(6, min_repeats * period):
                segment = words[start : start + length]
                if not any(
                    segment[:-shorter_period] == segment[shorter_period:]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats over a three-word vocabulary, many just too short to count as a run."""
    if depth == 0:
        return rng.choices("abA", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = (unit * 6)[: len(unit) * rng.randint(2, 5) + rng.randint(-1, 1)]
    return repeated + rng.choices("abA", k=rng.randint(0, 2))


def collect_runs(df) -> list[list[tuple]]:
    return [
        [tuple(run.values()) for run in runs]
        for runs in collect_ordered_by_id(df, "runs")
    ]


@pytest.mark.parametrize("min_repeats", [3, 4, 5])
def test_runs_match_brute_force(spark, min_repeats):
    rng = random.Random(min_repeats)
    values = [
        generate_nested_repeats(rng, rng.randint(0, 4))[:1_200] for _ in range(300)
    ]
    result_df = with_periodic_runs(texts(spark, map(" ".join, values)), min_repeats)
    expected = [brute_force_runs(words, min_repeats) for words in values]
    assert (
        collect_runs(result_df) == expected
        and max(run[2] for runs in expected for run in runs) > 128
    )
    assert collect_ordered_by_id(result_df, "collapsed") == list(
        map(collapsed, values, expected)
    )


def test_minimum_run_length_is_exact_for_each_period(spark):
    periods = [*range(2, 140), 255, 256, 257, 1_023, 1_024]
    minimal_runs = [
        [f"w{position % period}" for position in range(4 * period)]
        for period in periods
    ]
    values = [
        " ".join(words)
        for run in minimal_runs
        for words in (run, ["x", *run, "y"], run[1:])
    ]
    expected = [
        runs
        for period in periods
        for runs in ([(0, 4 * period, period)], [(1, 4 * period, period)], [])
    ]
    assert collect_runs(with_periodic_runs(texts(spark, values))) == expected


def test_handles_very_long_texts_and_periods(spark):
    values = [
        " ".join(f"w{position % 50_001}" for position in range(220_000)),
        "la " * 500_000,
    ]
    assert collect_runs(with_periodic_runs(texts(spark, values))) == [
        [(0, 220_000, 50_001)],
        [(0, 500_000, 1)],
    ]


def test_runs_stop_at_document_boundaries_and_words_split_only_on_ascii_whitespace(
    spark,
):
    values = [
        "a a a",
        "a a a",
        "\x0ba\ta\r\na  a\x0ca a ",
        "a\xa0a a a a a\x85a",
        "a a a A a a",
    ]
    result_df = with_periodic_runs(texts(spark, values).coalesce(1))
    assert collect_runs(result_df) == [[], [], [(0, 6, 1)], [], []]
    assert collect_ordered_by_id(result_df, "collapsed") == [
        *values[:2],
        "a",
        *values[3:],
    ]


def test_most_repeated_run_compares_exactly_and_ties_resolve_to_first(spark):
    values = ["a b " * 6 + "c " * 6, "a b c " * 4 + "a x " + "d e " * 4 + "d", "none"]
    result_df = with_periodic_runs(texts(spark, values)).withColumn(
        "start", most_repeated_run("runs")["start"]
    )
    assert collect_ordered_by_id(result_df, "start") == [0, 14, None]
