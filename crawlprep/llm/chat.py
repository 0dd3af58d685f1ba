"""Format conversations with tool calls as canonical JSON, using only built-in Spark expressions.

Each message's calls are topologically sorted by dependency, and their arguments are validated
against the tool schemas. Results are matched to calls by a hash join on conversation ID and
call ID, then placed directly after the calling message, in call order.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import fingerprint
from crawlprep.llm.canonical_json import is_json, parse_json_strict
from crawlprep.llm.json_schema import matches_schema
from crawlprep.operators.joins import lookup_join, semi_join
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.storage.workspace import Workspace

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
PART_BYTES = 4 * 2**20

_CALL_KEY = ["conv_id", "call_id"]


def _topological_sort(calls: Column) -> Column:
    """Sort calls by dependency, using Kahn's algorithm one level at a time.

    Returns a struct of the sorted calls (``placed``) and those blocked by a cycle (``waiting``).
    """

    def place_ready_calls(state: Column, _: Column) -> Column:
        def is_ready(call: Column) -> Column:
            return ~F.arrays_overlap(
                call["depends_on"], F.array_compact(state["waiting"]["id"])
            )

        return F.struct(
            F.concat(state["placed"], F.filter(state["waiting"], is_ready)).alias(
                "placed"
            ),
            F.filter(state["waiting"], lambda call: ~is_ready(call)).alias("waiting"),
        )

    initial_state = F.struct(
        F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting")
    )
    return F.aggregate(calls, initial_state, place_ready_calls)


def _normalize_messages(rows: DataFrame) -> DataFrame:
    """Normalize messages to a standard schema and sort each message's calls by dependency."""

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in rows.columns else F.lit(None).cast(data_type)

    def normalize_call(call: Column) -> Column:
        dependencies = F.coalesce(call["depends_on"], F.array().cast("array<string>"))
        return F.struct(
            *[call[name].alias(name) for name in ("id", "name", "arguments")],
            F.array_sort(F.array_distinct(F.array_compact(dependencies))).alias(
                "depends_on"
            ),
        )

    calls = F.transform(
        F.array_compact(column_or_null("tool_calls", TOOL_CALLS_TYPE)), normalize_call
    ).cast(TOOL_CALLS_TYPE)
    return rows.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.lower(F.trim("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
        column_or_null("tool_call_id", "string").alias("call_id"),
        _topological_sort(F.coalesce(calls, F.array().cast(TOOL_CALLS_TYPE))).alias(
            "order"
        ),
    ).select(
        "conv_id",
        "turn",
        "role",
        "content",
        "call_id",
        F.concat("order.placed", "order.waiting").alias("calls"),
        F.size("order.placed").alias("placed"),
    )


def _message_json() -> Column:
    """Serialize a message as compact JSON with sorted keys. Unparsable arguments stay strings."""

    def canonicalize_call(call: Column) -> Column:
        arguments = F.coalesce(
            parse_json_strict(call["arguments"]), call["arguments"].cast("variant")
        )
        return F.struct(
            arguments.alias("arguments"),
            F.when(F.size(call["depends_on"]) > 0, call["depends_on"]).alias(
                "depends_on"
            ),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    calls = F.when(F.size("calls") > 0, F.transform("calls", canonicalize_call)).alias(
        "tool_calls"
    )
    message = F.struct("content", "role", F.col("call_id").alias("tool_call_id"), calls)
    return F.to_json(message, {"ignoreNullFields": "true"})


def _error_codes(**conditions: Column) -> Column:
    """Build an ``errors`` array with a ``code:call_id`` entry for each true condition."""
    errors = [
        F.when(condition, F.concat_ws(":", F.lit(code), "call_id"))
        for code, condition in conditions.items()
    ]
    return F.array_compact(F.array(*errors)).alias("errors")


def _validate_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per call, with the errors that can be detected from its message alone."""
    messages_with_calls = messages.filter(F.size("calls") > 0).select(
        "conv_id", "turn", "placed", "calls", F.xxhash64("json").alias("message")
    )
    calls = messages_with_calls.select(
        "*", F.posexplode("calls").alias("rank", "call"), "calls.id"
    )
    raw_args = F.col("call.arguments")
    parsed_calls = calls.withColumns(
        {
            "call_id": F.col("call.id"),
            "is_json": is_json(raw_args),
            "arguments": parse_json_strict(raw_args),
        }
    )
    name = F.col("call.name")
    arguments = F.col("arguments")
    schema_violations = [
        (name == tool) & ~matches_schema(arguments, schema)
        for tool, schema in tools.items()
    ]
    return parsed_calls.select(
        *_CALL_KEY,
        "turn",
        "message",
        "rank",
        F.array_except("call.depends_on", "id").alias("needs"),
        _error_codes(
            missing_id=F.col("call_id").isNull(),
            unknown_tool=name.isNull() | ~name.isin(list(tools)),
            malformed_arguments=~F.col("is_json"),
            inexact_arguments=F.col("is_json") & arguments.isNull(),
            invalid_arguments=arguments.isNotNull()
            & reduce(or_, schema_violations, F.lit(False)),
            dependency_cycle=F.col("rank") >= F.col("placed"),
        ),
    ).distinct()


def format_conversations(
    rows: DataFrame,
    tools: Mapping[str, Mapping[str, Any]],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Validate conversations and serialize them as canonical JSON records.

    The output columns are ``conv_id``, ``part``, ``n_messages``, ``errors``, ``is_valid`` and
    ``json``.

    ``rows`` must have ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls``
    (of type :data:`TOOL_CALLS_TYPE`) and, for tool results, ``tool_call_id``. Other columns are
    ignored. ``tools`` maps each tool name to the JSON Schema of its arguments. A call may depend
    on calls in the same message or in earlier turns.

    Invalid messages are never dropped. ``errors`` is a sorted array of ``code:call_id`` entries,
    with these codes: ``missing_id``, ``duplicate_id``, ``unknown_tool``, ``malformed_arguments``,
    ``inexact_arguments``, ``invalid_arguments``, ``dependency_cycle``, ``unknown_dependency``,
    ``missing_result``, ``duplicate_result``, ``orphan_result``, ``early_result`` and
    ``incomplete_message`` (null conversation ID, turn or role). Arguments are inexact if they are
    valid JSON but cannot be parsed losslessly, in which case the original string is preserved;
    see :func:`~crawlprep.llm.canonical_json.parse_json_strict`.

    Null text is treated as empty, and text and arguments are never truncated. Rows are
    deduplicated, and messages within a turn are ordered by JSON prefix and then by digest.
    Long conversations are split into parts of about ``part_bytes``, numbered in ascending order.
    Each part lists only the errors in its own turns, but ``is_valid`` applies to the whole
    conversation. A message with a null conversation ID or turn becomes a separate record. Empty
    input produces no rows.
    """
    spark = rows.sparkSession
    workspace = Workspace(spark, "chats")
    with Workspace(spark, "messages") as scratch:
        messages = scratch.save(
            _normalize_messages(rows)
            .withColumn("json", _message_json())
            .drop("content")
        )
        entries = workspace.save(
            _entries(messages, scratch.save(_validate_calls(messages, tools)))
        )
    return _build_records(entries, part_bytes, workspace)


def _entries(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Union message rows and error rows (null ``json``), keyed by parent turn (``anchor``)."""
    is_result = F.col("role").eqNullSafe("tool") | F.col("call_id").isNotNull()
    is_incomplete = (
        F.col("conv_id").isNull() | F.col("turn").isNull() | F.col("role").isNull()
    )
    serialized_messages = messages.select(*_CALL_KEY, "turn", "role", "json")
    results = serialized_messages.filter(is_result).distinct()

    calls_by_id = calls.groupBy(_CALL_KEY).agg(
        F.min(F.struct("turn", "rank")).alias("caller"), F.count("*").alias("uses")
    )
    call_lookup = calls_by_id.hint("shuffle_hash")
    call_turn = F.col("caller.turn")
    result_entries = results.join(call_lookup, _CALL_KEY, "left").select(
        "conv_id",
        F.coalesce(call_turn, "turn").alias("anchor"),
        F.coalesce("caller.rank", F.lit(-1)).alias("rank"),
        "turn",
        "json",
        _error_codes(
            orphan_result=F.col("uses").isNull(),
            early_result=F.col("turn") < call_turn,
            incomplete_message=is_incomplete,
        ),
    )
    non_result_entries = serialized_messages.filter(~is_result).select(
        "conv_id",
        F.col("turn").alias("anchor"),
        F.lit(-1).alias("rank"),
        "turn",
        "json",
        _error_codes(incomplete_message=is_incomplete),
    )

    result_counts = results.groupBy(_CALL_KEY).count().hint("shuffle_hash")
    cardinality_errors = calls_by_id.join(result_counts, _CALL_KEY, "left").select(
        "conv_id",
        call_turn.alias("anchor"),
        _error_codes(
            duplicate_id=F.col("call_id").isNotNull() & (F.col("uses") > 1),
            missing_result=F.col("count").isNull(),
            duplicate_result=F.col("count") > 1,
        ),
    )
    dependencies = calls.select("conv_id", "turn", F.explode("needs").alias("call_id"))
    dependency_errors = dependencies.join(call_lookup, _CALL_KEY, "left").select(
        "conv_id",
        F.col("turn").alias("anchor"),
        _error_codes(
            unknown_dependency=~F.coalesce(call_turn < F.col("turn"), F.lit(False))
        ),
    )
    error_entries = (
        calls.select("conv_id", F.col("turn").alias("anchor"), "errors")
        .union(cardinality_errors)
        .union(dependency_errors)
        .filter(
            (F.size("errors") > 0)
            & F.col("conv_id").isNotNull()
            & F.col("anchor").isNotNull()
        )
    )
    return non_result_entries.union(result_entries).unionByName(
        error_entries, allowMissingColumns=True
    )


def _build_records(
    entries: DataFrame, part_bytes: int, workspace: Workspace
) -> DataFrame:
    has_null_key = F.col("conv_id").isNull() | F.col("anchor").isNull()
    sort_cols = ["anchor", "rank", "turn", "opening", "entry"]
    entries = entries.withColumns(
        {
            "opening": F.left("json", F.lit(256)),
            "entry": F.hex(fingerprint(*entries.columns)),
            "size": F.octet_length(F.concat_ws("", "json", "errors")),
        }
    )
    keyed_entries = entries.filter(~has_null_key)
    conversation_stats = workspace.save(
        keyed_entries.groupBy("conv_id").agg(
            (F.sum("size") > part_bytes).alias("is_long"),
            F.bool_or(F.size("errors") > 0).alias("is_faulty"),
        )
    )
    long_conv_ids = conversation_stats.filter("is_long").select("conv_id")
    if long_conv_ids.isEmpty():
        entries = entries.withColumn("part", F.lit(0).cast("long"))
    else:
        sizes = semi_join(
            keyed_entries.select("conv_id", *sort_cols, "size"), long_conv_ids
        ).distinct()
        running_totals = {"before": total("size")}
        sizes = scan_groups(
            sizes, ["conv_id"], sort_cols, earlier=running_totals, workspace=workspace
        )
        part_numbers = sizes.select(
            "entry", F.floor(F.col("before") / part_bytes).alias("part")
        )
        entries = lookup_join(entries, part_numbers, "entry").fillna({"part": 0})

    message = F.when(F.col("json").isNotNull(), F.struct(*sort_cols, "json"))
    parts = entries.groupBy(
        "conv_id", "part", F.when(has_null_key, F.col("entry")).alias("stray")
    ).agg(
        F.sort_array(F.collect_set(message)).alias("messages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("errors")))).alias(
            "errors"
        ),
    )
    record_json = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    return lookup_join(parts, conversation_stats.filter("is_faulty"), "conv_id").select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        "errors",
        ((F.size("errors") == 0) & F.col("is_faulty").isNull()).alias("is_valid"),
        record_json.alias("json"),
    )
