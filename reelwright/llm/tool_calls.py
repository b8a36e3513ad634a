"""Convert chat logs with tool calls into ordered, validated, canonical JSON for training.

Each message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, an
array of ``id``, ``name`` and ``arguments`` (a JSON string). Messages with the ``tool`` role carry
the ``tool_call_id`` they respond to. An argument ``{"$ref": "<id>"}`` references the result of
another call and creates a dependency on it. Logs store results in arrival order; the output places
each result after its call, and each call after the results it depends on.

Only built-in Spark functions are used, and no step loads an entire conversation into memory.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    arrays_overlap,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from reelwright.llm.json_schema import get_nesting_depth, violations
from reelwright.operators.frames import create_summary_df, union_all
from reelwright.operators.running import number_rows_per_group
from reelwright.runtime import Scratch, scratch_table

ROLES = ("system", "user", "assistant", "tool")
MESSAGES_PER_PAGE = 256

_CALLS_DDL = "array<struct<id: string, name: string, arguments: string>>"
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'
_CALL_JOIN_KEY = ["conversation", "call_id"]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one ordered, validated row per text message, tool call and tool result.

    ``tool_schemas`` maps each tool name to its JSON schema.

    The output columns are ``conv_id``, ``conversation`` (a non-null conversation key), ``position``
    (zero-based), ``turn``, ``kind`` (``text``, ``call`` or ``result``), ``call_id``, ``problems``
    and ``message`` (compact JSON with sorted keys and null fields omitted). Invalid rows are kept,
    with their validation errors listed in ``problems``:

    - texts: ``unknown_role`` (including null) and ``missing_text`` (null; empty text is valid);
    - calls: ``missing_id``, ``repeated_id``, ``unknown_tool``, ``malformed_arguments``, any errors
      from ``json_schema.violations``, ``unanswered``, ``circular_dependency``, and
      ``unknown_dependency`` if no call in the same or an earlier message has the referenced id;
    - results: ``orphan_result`` (the row stays at its original turn) and ``repeated_result``.

    If several calls share an id, it resolves to the first. Duplicate rows are removed. Messages in
    the same turn are ordered by content hash, null turns sort last, and null conversation ids are
    grouped into one conversation. Extra input columns are ignored.
    """
    with Scratch() as scratch:
        deduplicated = scratch.table(_deduplicate_messages(messages))
        calls = scratch.table(_validate_calls(deduplicated, tool_schemas))
        is_result = col("role").eqNullSafe("tool")
        results = deduplicated.filter(is_result)
        is_text_event = col("text").isNotNull() | (size("calls") == 0)
        events = union_all(
            [
                _build_text_events(deduplicated.filter(~is_result & is_text_event)),
                _build_call_events(calls, results),
                _build_result_events(results, calls),
            ]
        )
        events = scratch_table(events)

    numbered = number_rows_per_group(
        events, "conversation", ["anchor", "kind", "place"], "number"
    )
    return numbered.select(
        "conv_id",
        "conversation",
        (col("number") - 1).alias("position"),
        *("turn", "kind", "call_id", "problems", "message"),
    )


def build_chat_documents(
    events: DataFrame, messages_per_page: int = MESSAGES_PER_PAGE
) -> DataFrame:
    """Aggregate ``link_tool_calls`` output into a canonical JSON ``document`` per conversation.

    Conversations longer than ``messages_per_page`` are paginated to bound the row size. Each page
    includes its message, call and result counts and its distinct ``problems``.
    """
    sorted_messages = array_sort(collect_list(struct("position", "message")))["message"]
    document = concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}"))
    errors = array_sort(array_distinct(flatten(collect_list("problems"))))
    page = call_function("div", col("position"), lit(messages_per_page))
    pages = events.groupBy("conversation", "conv_id", page.alias("page")).agg(
        count("*").alias("n_messages"),
        count_if(col("kind") == "call").alias("n_calls"),
        count_if(col("kind") == "result").alias("n_results"),
        (size(errors) == 0).alias("valid"),
        errors.alias("problems"),
        document.alias("document"),
    )
    return pages.drop("conversation")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a non-null ``conversation`` key and a ``place`` sort key."""
    calls, call_id = lit(None), lit(None)
    if "tool_calls" in messages.columns:
        calls = transform(
            "tool_calls",
            lambda call: struct(call["id"], call["name"], call["arguments"]),
        )
    if "tool_call_id" in messages.columns:
        call_id = col("tool_call_id")
    message_key = struct(
        col("turn").isNull().alias("unplaced"),
        "turn",
        xxhash64(to_json(struct("role", "text", "call_id", "calls"))).alias("content"),
    )
    sort_key = struct(message_key.alias("message"), lit(0).alias("step"))
    return (
        messages.select(
            "conv_id",
            "turn",
            col("role").cast("string"),
            col("text").cast("string"),
            call_id.cast("string").alias("call_id"),
            coalesce(calls.cast(_CALLS_DDL), array()).alias("calls"),
        )
        .distinct()
        .withColumns({"conversation": to_json(array("conv_id")), "place": sort_key})
    )


def _validate_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode messages into one validated row per tool call.

    Each row has a sort key (``place``), dependency ids (``needs``) and the validation errors that
    can be detected from its message alone (``own``).
    """
    schemas_df = create_summary_df(
        messages.sparkSession,
        [
            (name, json.dumps(schema), get_nesting_depth(schema))
            for name, schema in tool_schemas.items()
        ],
        "name string, schema string, depth int",
    ).withColumn("schema", parse_json("schema"))

    def build_dependency_node(call: Column, index: Column) -> Column:
        canonical_json = to_json(try_parse_json(call["arguments"]))
        quoted_ids = coalesce(
            regexp_extract_all(canonical_json, lit(_REFERENCE_PATTERN)), array()
        )
        dependencies = transform(
            array_distinct(quoted_ids), lambda x: parse_json(x).cast("string")
        )
        return struct(
            index.alias("index"), call["id"].alias("id"), dependencies.alias("needs")
        )

    step = array_position("order", col("index")).cast("int")
    arguments = col("arguments")
    errors = _collect_validation_errors(
        missing_id=col("call_id").isNull(),
        unknown_tool=col("schema").isNull(),
        malformed_arguments=arguments.isNull(),
        circular_dependency=col("circular"),
    )
    call = struct(
        coalesce(arguments, col("raw").cast("variant")).alias("arguments"),
        col("call_id").alias("id"),
        "name",
    )
    return (
        messages.filter(size("calls") > 0)
        .withColumn("graph", transform("calls", build_dependency_node))
        .withColumn("order", _topological_order(col("graph")))
        .select("*", posexplode("calls").alias("index", "call"))
        .select(
            *("conv_id", "conversation", "turn", "role", "call.name"),
            col("place")
            .withField(
                "step", when(step > 0, step).otherwise(size("calls") + col("index"))
            )
            .alias("place"),
            (step == 0).alias("circular"),
            col("call.id").alias("call_id"),
            col("call.arguments").alias("raw"),
            try_parse_json("call.arguments").alias("arguments"),
            get("graph", "index")["needs"].alias("needs"),
        )
        .join(broadcast(schemas_df), "name", "left")
        .select(
            *("conv_id", "conversation", "turn", "place", "call_id", "name", "needs"),
            concat(errors, violations(arguments, col("schema"), col("depth"))).alias(
                "own"
            ),
            to_json(struct("role", array(call).alias("tool_calls"))).alias("message"),
        )
    )


def _topological_order(calls: Column) -> Column:
    """Return the indices of a message's calls in topological order, level by level (Kahn, 1962).

    Calls blocked by a dependency cycle are omitted.
    """

    def process_next_level(state: Column, _call: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["needs"], state["waiting"]["id"]).eqNullSafe(
                True
            )

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        return struct(
            concat(state["done"], ready["index"]).alias("done"),
            when(size(ready) > 0, F.filter(state["waiting"], is_blocked))
            .otherwise(array())
            .alias("waiting"),
        )

    initial_state = struct(
        array().cast("array<int>").alias("done"), calls.alias("waiting")
    )
    return aggregate(calls, initial_state, process_next_level)["done"]


def _build_text_events(texts: DataFrame) -> DataFrame:
    errors = _collect_validation_errors(
        unknown_role=~col("role").isin(*ROLES).eqNullSafe(True),
        missing_text=col("text").isNull(),
    )
    message = to_json(struct(col("text").alias("content"), "role"))
    unlinked = texts.withColumn("call_id", lit(None).cast("string"))
    return _build_events(unlinked, "text", col("place"), errors, message)


def _build_call_events(calls: DataFrame, results: DataFrame) -> DataFrame:
    first_calls = _get_first_positions(calls, "owner")
    dependencies = calls.select(
        "conversation", "place", explode("needs").alias("call_id")
    )
    unresolved = (
        _hash_join(dependencies, first_calls, _CALL_JOIN_KEY)
        .filter(col("owner").isNull() | (col("owner.message") > col("place.message")))
        .select("conversation", "place", lit(True).alias("unmet"))
        .distinct()
    )
    call_result_pairs = _hash_join(
        first_calls, _get_first_positions(results, "answer"), _CALL_JOIN_KEY
    )
    linked = _hash_join(
        _hash_join(calls, unresolved, ["conversation", "place"]),
        call_result_pairs,
        _CALL_JOIN_KEY,
    )
    errors = _collect_validation_errors(
        repeated_id=col("place") > col("owner"),
        unanswered=col("answer").isNull(),
        unknown_dependency=col("unmet"),
    )
    return _build_events(
        linked, "call", col("place"), concat("own", errors), col("message")
    )


def _build_result_events(results: DataFrame, calls: DataFrame) -> DataFrame:
    first_calls = calls.groupBy(_CALL_JOIN_KEY).agg(
        F.min(struct("place", "name")).alias("owner")
    )
    call_result_pairs = _hash_join(
        _get_first_positions(results, "answer"), first_calls, _CALL_JOIN_KEY
    )
    errors = _collect_validation_errors(
        orphan_result=col("owner").isNull(),
        repeated_result=col("place") > col("answer"),
    )
    message = struct(
        col("text").alias("content"),
        "owner.name",
        "role",
        col("call_id").alias("tool_call_id"),
    )
    anchor = coalesce("owner.place", "place")
    return _build_events(
        _hash_join(results, call_result_pairs, _CALL_JOIN_KEY),
        "result",
        anchor,
        errors,
        to_json(message),
    )


def _build_events(
    df: DataFrame, kind: str, anchor: Column, errors: Column, message: Column
) -> DataFrame:
    """Project rows onto the common event schema.

    ``anchor`` is the primary sort key. For a result, it is the ``place`` of the matching call.
    """
    return df.select(
        *("conv_id", "conversation", "turn", "place", "call_id"),
        anchor.alias("anchor"),
        lit(kind).alias("kind"),
        array_sort(errors).alias("problems"),
        message.alias("message"),
    )


def _get_first_positions(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy(_CALL_JOIN_KEY).agg(F.min("place").alias(output_column))


def _hash_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join a lookup with unique keys, in a separate stage so Spark can split skewed keys."""
    return df.join(lookup_df.hint("rebalance").hint("shuffle_hash"), join_keys, "left")


def _collect_validation_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
