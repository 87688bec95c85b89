"""Tests that the skew-handling operators match their standard equivalents and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from reelsync.operators import components, fold
from reelsync.operators.links import Links
from reelsync.operators.ordering import (
    RunningAggregate,
    coded_ids,
    add_row_numbers,
    add_running_aggregates,
)
from reelsync.operators.skew import (
    HOT_ROWS_SETTING,
    HotKeys,
    top_n_per_group,
    salted_join,
)
from reelsync.session import temporary_settings
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, get_physical_plan

NUM_ROWS = 6_000


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with temporary_settings(
        spark,
        LARGE_TABLE_CONF | {HOT_ROWS_SETTING: 50, "spark.sql.shuffle.partitions": 12},
    ):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 499 END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=24).selectExpr(
        "id", key_expr, "id % 7 AS time", "nullif(id % 5, 0) AS value"
    )


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
@pytest.mark.parametrize("keys", ["0, 0, 2, 4, 9999, NULL", "2, 4"])
def test_salted_join_matches_unsalted_join(spark, rows, how, keys):
    skewed_df = rows.select("key")
    lookup_df = spark.sql(
        f"SELECT posexplode(CAST(array({keys}) AS ARRAY<LONG>)) AS (place, key)"
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_preserves_rows_when_key_types_differ(spark, rows):
    lookup_df = spark.sql("SELECT explode(array(0, 2)) AS key")
    assert_rows_equal(salted_join(rows, lookup_df, "key"), rows.join(lookup_df, "key"))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, rows, columns):
    skewed_df = rows.select(columns)
    lookup_df = spark.range(499).toDF("key")
    assert get_max_partition_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert get_max_partition_share(salted_join(skewed_df, lookup_df, "key")) < 1 / 5


def test_struct_key_is_salted_when_field_nullability_differs(spark, rows):
    skewed_df = rows.selectExpr("struct(key) AS key")
    lookup_df = spark.range(499).selectExpr("struct(id AS key) AS key")
    joined_df = salted_join(skewed_df, lookup_df, "key")
    assert get_max_partition_share(joined_df) < 1 / 5
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key"))


def test_uniformly_distributed_keys_are_not_salted(rows):
    assert not HotKeys(rows, "id")


def test_salt_count_scales_with_key_frequency(rows):
    salt_counts = dict(
        rows.select("key", HotKeys(rows, "key").salts("key")).distinct().collect()
    )
    assert (salt_counts[0], salt_counts[None], salt_counts[2]) == (41, 20, 1)


@pytest.mark.parametrize("how", ["inner", "left_semi", "right", "left"])
def test_hot_null_keys_are_salted_only_when_join_preserves_them(spark, rows, how):
    joined_df = salted_join(
        rows.filter("key IS DISTINCT FROM 0"), spark.range(499).toDF("key"), "key", how
    )
    assert ("_salt" in get_physical_plan(joined_df)) == (how == "left")


def test_denormalize_prunes_hot_root_entries_before_aggregation(spark, rows):
    members_df = rows.selectExpr("id", "string(time) AS name")
    relation = fold.Relation(
        Links.of(rows, "key", "id"), members_df, "members", merge_namesakes=True
    )
    for first_root_id, expected_count in ((0, 7), (1, 0)):
        entries_df = fold._prune_skewed_entries(
            relation, spark.range(first_root_id, 9).toDF("root_id")
        )
        assert entries_df.filter("root_id = 0").count() == expected_count
    (document,) = fold.denormalize(spark.range(1), [relation]).collect()
    assert document.members == [
        (0, "0"),
        (15, "1"),
        (9, "2"),
        (3, "3"),
        (18, "4"),
        (12, "5"),
        (6, "6"),
    ]


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_n_per_group(rows, ["key"], ["id"], 201))
    assert "201, Partial" in plan


def test_running_aggregates_match_window_functions_and_avoid_skew(rows):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = rows.withColumns(
        {
            "before": F.sum("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": lead("id").over(window),
        }
    )
    preceding_sum = RunningAggregate(F.sum, col("value"))
    following_min = RunningAggregate(F.min, struct("time", "id"), over_later_rows=True)
    actual_df = add_running_aggregates(
        rows, ["key"], ["time", "id"], before=preceding_sum, following=following_min
    )
    assert_rows_equal(
        actual_df.withColumn("following", col("following.id")), expected_df
    )
    assert get_max_partition_share(actual_df.filter("before > 0")) < 1 / 4


def test_row_numbers_are_contiguous_across_partitions(rows):
    df = rows.withColumn("half", col("id") % 2)
    order_by = [asc_nulls_last("key"), "id"]
    expected_position = (
        row_number().over(Window.partitionBy("half").orderBy(*order_by)).cast("long")
        - 1
    )
    assert_rows_equal(
        add_row_numbers(df, ["half"], order_by, "position"),
        df.withColumn("position", expected_position),
    )


def test_id_encoding_preserves_sort_order(rows):
    codes = [
        code
        for _, code in sorted(
            coded_ids(rows.selectExpr("md5(string(id)) AS id"), "code").collect()
        )
    ]
    assert codes == sorted(set(codes)) and len(codes) == NUM_ROWS


def brute_force_components(nodes, edges) -> list[tuple]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_connected_components_converges_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(1_000)]
    star_edges = [(1_500, node) for node in range(1_100, 2_000)]
    random_edges = [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(330)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:9]
    iterations = []
    original_leaders = components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda *args: iterations.append(None) or original_leaders(*args),
    )

    nodes_df = spark.range(2_600).selectExpr("id", "id AS node")
    components_df = components.connected_components(
        nodes_df, spark.createDataFrame(edges, "one LONG, other LONG")
    )
    assert sorted(components_df.collect()) == brute_force_components(
        range(2_600), edges
    )
    assert len(iterations) <= 9
