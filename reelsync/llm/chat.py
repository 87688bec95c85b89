"""Format logged conversations with tool calls as canonical JSON, using only DataFrame operations.

The message schema is (conv_id, turn, role, text, tool_calls, tool_call_id). `tool_calls` is an array of (id, name,
arguments, depends_on), where `arguments` is JSON text and `depends_on` lists call ids. A message with role `tool` is
the result of the call referenced by its `tool_call_id`, regardless of the turn at which it was logged.

Calls are ordered, validated and linked on a metadata-only projection without `text`. The text is then re-read and sent
directly to the output records, so except in oversized conversations a message is shuffled once and a result at most
twice.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    overlay,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from reelsync.functions.json_text import is_json_object
from reelsync.llm.call_order import compute_topological_levels
from reelsync.llm.canonical_json import canonical_json, has_oversized_number
from reelsync.llm.json_schema import find_violations
from reelsync.operators.combine import union_all
from reelsync.operators.ordering import RunningAggregate, add_running_aggregates
from reelsync.operators.skew import HotKeys, salted_join
from reelsync.sources.scratch import Scratch, materialise

TOOL_COLUMNS = {
    "tool_calls": "array<struct<id string, name string, arguments string, depends_on array<string>>>",
    "tool_call_id": "string",
}
ITEMS_PER_RECORD = 2048

_CALL_KEY = ["conversation", "id"]
_POSITION_KEY = ["conversation", "position"]
_ITEM_ORDER = ["slot", "position", "follows_call"]


def format_conversations(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    items_per_record: int = ITEMS_PER_RECORD,
) -> DataFrame:
    """Format messages as records of (conv_id, part, n_parts, n_items, n_calls, problems, valid, json).

    `tool_schemas` maps each tool name to its argument schema.

    `json` lists a conversation's messages in turn order, each followed by its calls, and each call by its result. A
    call that depends, directly or transitively, on a later call is moved to just after it. Keys are sorted, numbers
    are normalized and insignificant whitespace is removed, including within arguments.

    To bound row and task size, long conversations are split into parts of `items_per_record` items, with a call and
    its result counting as one item. `problems` is reported per part, and `valid` is true only if no part has any.

    Invalid items are never dropped. `problems` lists each error with its call id:

    - `unknown_tool`: the tool is not in `tool_schemas`.
    - `malformed_arguments`: not a single JSON object with unique keys; kept as a string.
    - `oversized_number`: a number overflows a double; its exact value is kept.
    - Any violation of the tool's argument schema.
    - `missing_result`: the call has no result.
    - `duplicate_id`: the id is reused; references resolve to its first call.
    - `cyclic_dependency`: the call is in or depends on a cycle; it keeps its logged position.
    - `unknown_dependency`: a dependency matches no call in the conversation.
    - `unlinked_result`: the result has no matching call or is not that call's first result; it stays at its own turn.

    Rows are deduplicated, and ties on `turn` are broken by a content hash. Null turns sort first, null conversation
    ids form one conversation, null call ids never match, and all other nulls are written as JSON null. Text is
    preserved as is, whatever its length. The two tool columns are optional, extra columns are ignored, and empty input
    gives empty output.
    """
    keyed = _with_struct_keys(messages)
    metadata = materialise(keyed.drop("text"))
    calls = materialise(_validate_calls(metadata, tool_schemas))
    links = materialise(_match_calls_to_results(calls, _results(metadata)))
    dependencies = _resolve_dependencies(calls, links)
    links_with_slots = materialise(
        links.join(
            dependencies.withColumnRenamed("position", "call"),
            ["conversation", "call"],
            "left",
        )
    )
    result_items = _build_result_items(
        _results(keyed), links_with_slots, HotKeys(_results(metadata), *_CALL_KEY)
    )
    items = union_all(
        [
            _build_message_items(keyed),
            _build_call_items(calls, links, dependencies),
            result_items,
        ]
    )
    return _build_records(_assign_parts(items, metadata, items_per_record))


def _with_struct_keys(messages: DataFrame) -> DataFrame:
    """Add `conversation` and `position` as struct join keys, which compare equal even when a field is null."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in TOOL_COLUMNS.items()
        if name not in messages.columns
    }
    content_hash = xxhash64("text", to_json(struct("role", *TOOL_COLUMNS)))
    position = struct("turn", content_hash.alias("content"), lit(-1).alias("step"))
    keys = struct("conv_id").alias("conversation"), position.alias("position")
    return messages.withColumns(missing_cols).select(
        *keys, "role", "text", *TOOL_COLUMNS
    )


def _results(messages: DataFrame) -> DataFrame:
    return messages.filter("role = 'tool'").withColumnRenamed("tool_call_id", "id")


def _assign_parts(items: DataFrame, metadata: DataFrame, max_items: int) -> DataFrame:
    """Add `part`, `n_parts` and `has_faulty_part`.

    Items are numbered only in oversized conversations, and in slices for hot keys. Sizes include duplicates, so an
    unnumbered conversation sends at most `max_items` rows to its task.
    """
    sizes = metadata.groupBy("conversation").agg(
        expr("sum(1 + coalesce(array_size(tool_calls), 0)) AS items")
    )
    oversized = materialise(sizes.filter(col("items") > max_items))
    single_part_exprs = "*", "0L AS part", "1L AS n_parts", "false AS has_faulty_part"
    if oversized.isEmpty():
        return items.selectExpr(*single_part_exprs)
    hot_keys = HotKeys(metadata, "conversation")
    increment = expr("int(NOT follows_call)")
    short_df, long_df = (
        salted_join(items, oversized, "conversation", how, hot_keys)
        for how in ("left_anti", "left_semi")
    )
    long_df = materialise(long_df.distinct())
    totals = long_df.groupBy("conversation").agg(
        ceil(F.sum(increment) / max_items).alias("n_parts"),
        expr("bool_or(size(problems) > 0) AS has_faulty_part"),
    )
    with_totals = salted_join(
        long_df, materialise(totals), "conversation", hot=hot_keys
    )
    numbered = add_running_aggregates(
        with_totals,
        ["conversation"],
        _ITEM_ORDER,
        before=RunningAggregate(F.sum, increment),
    ).fillna({"before": 0})
    with_parts = numbered.withColumn(
        "part", floor((col("before") + increment - 1) / max_items)
    ).drop("before")
    return short_df.selectExpr(*single_part_exprs).unionByName(with_parts)


def _build_records(items: DataFrame) -> DataFrame:
    """Aggregate each part's sorted items into one record, deduplicating the items from duplicate messages."""
    sorted_items = sort_array(
        collect_set(struct(*_ITEM_ORDER, "json", "is_call", "problems"))
    ).alias("items")
    parts = items.groupBy(
        "conversation.conv_id", "part", "n_parts", "has_faulty_part"
    ).agg(sorted_items)
    problems = flatten("items.problems")
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        size("items").cast("long").alias("n_items"),
        size(array_remove("items.is_call", False)).cast("long").alias("n_calls"),
        sort_array(problems).alias("problems"),
        ((size(problems) == 0) & ~col("has_faulty_part")).alias("valid"),
        concat(lit('{"items":['), array_join("items.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def _validate_calls(
    metadata: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call with its JSON, its row-level validation problems and its dependency ids (`needs`)."""
    exploded = metadata.select(
        *_POSITION_KEY, posexplode(array_compact("tool_calls")).alias("step", "call")
    )
    calls = exploded.select("*", "call.*")
    arguments = col("arguments")
    parsed = calls.withColumn(
        "parsed", when(is_json_object(arguments), try_parse_json(arguments))
    )
    violations = (
        when(col("name") == name, find_violations(col("parsed"), schema))
        for name, schema in tool_schemas.items()
    )
    well_formed_args = when(isnotnull("parsed"), arguments)
    flags = _collect_flags(
        malformed_arguments=isnull("parsed"),
        oversized_number=has_oversized_number(well_formed_args),
    )
    problems = concat(coalesce(*violations, lit(["unknown_tool"])), flags).alias(
        "problems"
    )
    dependency_ids = sort_array(
        array_distinct(array_compact(coalesce("depends_on", array())))
    )

    # Prepend the arguments directly, since they are already JSON text and their key sorts first.
    args_json = coalesce(
        canonical_json(well_formed_args),
        to_json(arguments.cast("variant")),
        lit("null"),
    )
    fields_json = _to_sorted_json(
        type=lit("tool_call"), id=col("id"), name=col("name"), depends_on=dependency_ids
    )
    item_json = concat(
        lit('{"arguments":'), args_json, overlay(fields_json, lit(","), 1)
    ).alias("json")
    position = col("position").withField("step", col("step")).alias("position")
    return parsed.select(
        "conversation",
        position,
        "id",
        dependency_ids.alias("needs"),
        item_json,
        problems,
    )


def _resolve_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return (conversation, position, slot, is_cyclic, is_unmet) for each call that has dependencies.

    `slot` is a sort key that gives a topological order: the latest position among the call and its transitive
    dependencies, then the call's level. All other items use their own position at level 0.
    """
    with Scratch(calls.sparkSession) as scratch:
        dependency_ids = calls.select(*_POSITION_KEY, explode("needs").alias("id"))
        resolved = salted_join(dependency_ids, links, _CALL_KEY, "left")
        edges = scratch.keep(
            resolved.selectExpr("conversation", "position AS call", "call AS needed")
        )
        dependents = edges.groupBy("conversation", "call").agg(
            expr("bool_or(needed IS NULL) AS is_unmet")
        )
        with_levels = dependents.join(
            compute_topological_levels(edges.dropna(), scratch),
            ["conversation", "call"],
            "left",
        )
        slot = when(
            ~col("is_cyclic"), _build_slot(greatest("call", "latest"), col("level"))
        ).alias("slot")
        return materialise(
            with_levels.select(
                "conversation", expr("call AS position"), slot, "is_cyclic", "is_unmet"
            )
        )


def _build_slot(position: Column, level: Column) -> Column:
    return struct(position.alias("after"), level.cast("long").alias("level"))


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return (conversation, id, call, result) with the positions of each id's first call and first result.

    Both sides are pre-aggregated to one narrow row per id, so a hot key cannot skew the join or bloat its hash table.
    """

    def get_first_positions(df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.filter("id IS NOT NULL")
            .groupBy(*_CALL_KEY)
            .agg(F.min("position").alias(output_col))
        )

    return get_first_positions(calls, "call").join(
        get_first_positions(results, "result").hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _build_message_items(messages: DataFrame) -> DataFrame:
    item_json = _to_sorted_json(
        type=lit("message"), role=col("role"), content=col("text")
    )
    return _build_items(
        messages.filter("role IS DISTINCT FROM 'tool'").withColumn("slot", lit(None)),
        item_json,
        array(),
    )


def _build_call_items(
    calls: DataFrame, links: DataFrame, dependencies: DataFrame
) -> DataFrame:
    with_dependencies = salted_join(calls, dependencies, _POSITION_KEY, "left")
    linked = salted_join(
        with_dependencies, links, _CALL_KEY, "left", HotKeys(calls, *_CALL_KEY)
    )
    flags = _collect_flags(
        duplicate_id=col("call") != col("position"),
        missing_result=expr("id IS NULL OR (call = position AND result IS NULL)"),
        cyclic_dependency=col("is_cyclic"),
        unknown_dependency=col("is_unmet"),
    )
    return _build_items(
        linked, col("json"), _prefix_with_id(concat("problems", flags)), is_call=True
    )


def _build_result_items(
    results: DataFrame, links: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build tool result items. The first result of each call inherits that call's position and slot."""
    matched_call = when(col("result") == col("position"), col("call"))
    linked = salted_join(results, links, _CALL_KEY, "left", hot_keys).withColumn(
        "call", matched_call
    )
    is_linked = isnotnull("call")
    repositioned = linked.withColumns(
        {"position": coalesce("call", "position"), "slot": when(is_linked, col("slot"))}
    )
    item_json = _to_sorted_json(
        type=lit("tool_result"), call_id=col("id"), content=col("text")
    )
    return _build_items(
        repositioned,
        item_json,
        _prefix_with_id(_collect_flags(unlinked_result=~is_linked)),
        follows_call=is_linked,
    )


def _build_items(
    df: DataFrame,
    item_json: Column,
    problems: Column,
    is_call: bool = False,
    follows_call: Column | bool = False,
) -> DataFrame:
    slot = coalesce("slot", _build_slot(col("position"), lit(0))).alias("slot")
    type_flags = lit(is_call).alias("is_call"), lit(follows_call).alias("follows_call")
    return df.select(
        *_POSITION_KEY, slot, *type_flags, item_json, problems.alias("problems")
    )


def _to_sorted_json(**fields: Column) -> Column:
    sorted_struct = struct(*(fields[key].alias(key) for key in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "false"}).alias("json")


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _prefix_with_id(problems: Column) -> Column:
    return transform(problems, lambda problem: concat_ws(" ", "id", problem))
