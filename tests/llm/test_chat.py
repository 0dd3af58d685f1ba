"""Tests for chat formatting and tool call validation. All conversations are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from crawlprep.llm.canonical_json import is_json, parse_json_strict
from crawlprep.llm.chat import TOOL_CALLS_TYPE, format_conversations
from crawlprep.llm.json_schema import matches_schema
from tests.helpers import create_df, get_physical_plan, collect_dicts, collect_tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
)
LOOKUP_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 1, "maxLength": 8},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["C", 1, {"b": 1, "a": 2}]}},
    },
}


def make_tool_call(call_id, *depends_on, name="lookup", arguments='{"city": "Oslo"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_turn(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {turn}", None, call_id


def make_text_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def collect_formatted_chats(spark, rows, **kwargs):
    turns_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "json", "errors", "calls"
    ).repartition(3)
    result_df = format_conversations(turns_df, {"lookup": LOOKUP_TOOL_SCHEMA}, **kwargs)
    assert "Python" not in get_physical_plan(result_df)
    return collect_dicts(result_df)


def test_formats_calls_and_results_in_dependency_order_as_canonical_json(spark):
    first_call = make_tool_call("a", arguments='{ "days":2.0,\n"city":"\\u00c5s" }')
    question = make_text_turn(1, 0, 'Say "hi"\n', " User")
    rows = [
        question,
        make_tool_call_turn(
            1, 1, make_tool_call("c", "b", "a"), make_tool_call("b", "a"), first_call
        ),
    ]
    rows += [
        make_tool_result_turn(1, 2, "c"),
        make_text_turn(1, 3, "Well?"),
        make_tool_result_turn(1, 4, "a"),
        make_tool_result_turn(1, 5, "b"),
    ]
    (record,) = collect_formatted_chats(spark, rows + rows)
    default_call = {"name": "lookup", "arguments": {"city": "Oslo"}}
    calls = [
        {"id": "a", "name": "lookup", "arguments": {"city": "Ås", "days": 2}},
        {"id": "b", "depends_on": ["a"], **default_call},
        {"id": "c", "depends_on": ["a", "b"], **default_call},
    ]
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "tool_call_id": "a", "content": "result 4"},
        {"role": "tool", "tool_call_id": "b", "content": "result 5"},
        {"role": "tool", "tool_call_id": "c", "content": "result 2"},
        {"role": "user", "content": "Well?"},
    ]
    assert (record["errors"], record["is_valid"], record["n_messages"]) == ((), True, 6)
    assert record["json"] == json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_calls_with_results(conv_id, *calls):
        return [
            make_tool_call_turn(conv_id, 1, *calls),
            *(make_tool_result_turn(conv_id, 2, call["id"]) for call in calls),
        ]

    cases = [
        (
            make_calls_with_results(0, make_tool_call("a", name="other")),
            ["unknown_tool:a"],
        ),
        (
            make_calls_with_results(
                1, make_tool_call("a", arguments='{"city": "x"} }')
            ),
            ["malformed_arguments:a"],
        ),
        (
            make_calls_with_results(2, make_tool_call("a", arguments="{}")),
            ["invalid_arguments:a"],
        ),
        (
            make_calls_with_results(
                3,
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c"),
            ),
            ["dependency_cycle:a", "dependency_cycle:b"],
        ),
        (
            make_calls_with_results(4, make_tool_call("a", "z")),
            ["unknown_dependency:z"],
        ),
        (
            [
                *make_calls_with_results(5, make_tool_call("a")),
                make_tool_call_turn(5, 3, make_tool_call("b", "a")),
            ],
            ["missing_result:b"],
        ),
        (
            [
                *make_calls_with_results(6, make_tool_call("a")),
                make_tool_result_turn(6, 3, "a"),
            ],
            ["duplicate_result:a"],
        ),
        (
            [
                *make_calls_with_results(7, make_tool_call("a")),
                make_tool_call_turn(7, 3, make_tool_call("a")),
            ],
            ["duplicate_id:a"],
        ),
        ([make_tool_result_turn(8, 0, "a")], ["orphan_result:a"]),
        (
            [
                make_tool_result_turn(9, 0, "a"),
                make_tool_call_turn(9, 1, make_tool_call("a")),
            ],
            ["early_result:a"],
        ),
        (
            [make_tool_call_turn(10, 0, make_tool_call(None))],
            ["missing_id", "missing_result"],
        ),
        (
            [make_text_turn(11, 0, "who?", None), make_text_turn(11, 0, "tie")],
            ["incomplete_message"],
        ),
    ]
    records = collect_formatted_chats(spark, [row for rows, _ in cases for row in rows])
    assert {r["conv_id"]: (r["n_messages"], list(r["errors"])) for r in records} == {
        conv_id: (len(rows), errors) for conv_id, (rows, errors) in enumerate(cases)
    }


def test_splits_conversations_by_size_and_propagates_validity_to_all_parts(spark):
    rows = [make_text_turn(1, turn, f"{turn}" + "x" * 100_000) for turn in range(9)]
    rows += [
        make_tool_call_turn(1, 9, make_tool_call("a")),
        make_text_turn(1, 11, None),
        make_text_turn(2, 999, "near"),
        make_text_turn(2, 10**9, "far"),
    ]
    rows += [
        make_text_turn(3, None, "when?"),
        make_text_turn(None, 0, "one"),
        make_text_turn(None, 0, "other"),
    ]
    records = sorted(
        collect_formatted_chats(spark, rows + rows, part_bytes=400_000),
        key=lambda r: r["part"],
    )
    summary = [
        (r["conv_id"], r["part"], r["n_messages"], r["is_valid"]) for r in records
    ]
    expected = [(1, 0, 4, False), (1, 1, 4, False), (1, 2, 3, False), (2, 0, 2, True)]
    expected += [(3, 0, 1, False), (None, 0, 1, False), (None, 0, 1, False)]
    assert sorted(summary, key=str) == sorted(expected, key=str)
    parts = [record for record in records if record["conv_id"] == 1]
    assert [part["errors"] for part in parts] == [(), (), ("missing_result:a",)]
    messages = [
        message for part in parts for message in json.loads(part["json"])["messages"]
    ]
    assert "".join(message["content"][:1] for message in messages) == "012345678"


def test_call_and_result_order_matches_reference_topological_sort(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(40):
        ids = rng.sample("abcdef", rng.randint(1, 6))
        deps = {
            call_id: sorted(rng.sample(ids[:n], rng.randint(0, n)))
            for n, call_id in enumerate(ids)
        }
        call_order, result_order = rng.sample(ids, len(ids)), rng.sample(ids, len(ids))
        rows.append(
            make_tool_call_turn(
                conv_id,
                0,
                *(make_tool_call(call_id, *deps[call_id]) for call_id in call_order),
            )
        )
        rows += [
            make_tool_result_turn(conv_id, turn, call_id)
            for turn, call_id in enumerate(result_order, 1)
        ]

        sorter, sorted_ids = TopologicalSorter(deps), []
        sorter.prepare()
        while ready := sorter.get_ready():
            sorted_ids += sorted(ready, key=call_order.index)
            sorter.done(*ready)
        default_call = {"name": "lookup", "arguments": {"city": "Oslo"}}
        calls = [
            default_call
            | {"id": call_id}
            | ({"depends_on": deps[call_id]} if deps[call_id] else {})
            for call_id in sorted_ids
        ]
        expected[conv_id] = [
            {"role": "assistant", "content": "", "tool_calls": calls}
        ] + [
            {
                "role": "tool",
                "tool_call_id": call_id,
                "content": f"result {result_order.index(call_id) + 1}",
            }
            for call_id in sorted_ids
        ]
    assert {
        record["conv_id"]: record["json"]
        for record in collect_formatted_chats(spark, rows)
    } == {
        conv_id: json.dumps(
            {"messages": messages}, sort_keys=True, separators=(",", ":")
        )
        for conv_id, messages in expected.items()
    }


def test_canonical_json_normalizes_numbers_losslessly(spark):
    canonical = {
        "[1e2, 100, 1.00E+2, 0.001e5, -0e7, -12.50e-1, 5e-3]": "[100,100,100,100,0,-1.25,0.005]",
        f'[1e100, 1{"0" * 100}, {"9" * 38}]': f'[1.0E100,1.0E100,{"9" * 38}]',
        r'{"b": "1e2 \" 1e2", "a": [true, null]}': r'{"a":[true,null],"b":"1e2 \" 1e2"}',
        "null": "null",
    }
    inexact = [
        "1e400",
        "[1e99999999999]",
        "1234567" * 6,
        '{"a":1,"a":2}',
        "[" * 9000 + "]" * 9000,
    ]
    malformed = [
        None,
        "",
        "01e2",
        "1,2",
        '1,"b":2',
        "1]",
        "{'a':1}",
        "NaN",
        '"open',
        "{} {}",
    ]
    texts_df = create_df(
        spark, [(text,) for text in (*canonical, *inexact, *malformed)], "text string"
    )
    parsed_df = texts_df.select(
        "text", is_json(texts_df.text), F.to_json(parse_json_strict(texts_df.text))
    )
    for text, is_valid, serialized in collect_tuples(parsed_df):
        assert (is_valid, serialized) == (
            text not in malformed,
            canonical.get(text),
        ), text


def test_accepts_large_arguments_and_preserves_inexact_arguments_verbatim(spark):
    large_args = json.dumps({"city": "1e2" + "x" * 21_000_000})
    overflow_args = '{"days": 1e400}'
    rows = [
        make_tool_call_turn(n, 0, make_tool_call("a", arguments=text))
        for n, text in enumerate([large_args, overflow_args])
    ]
    turns_df = create_df(
        spark,
        [*rows, make_tool_result_turn(0, 1, "a"), make_tool_result_turn(1, 1, "a")],
        SCHEMA,
    )
    result_df = format_conversations(turns_df, {"lookup": {"type": "object"}}).filter(
        "part = 0"
    )
    valid, inexact = collect_dicts(result_df.orderBy("conv_id"))
    assert valid["is_valid"] and large_args.replace(": ", ":") in valid["json"]
    assert inexact["errors"] == ("inexact_arguments:a",)
    assert json.dumps(overflow_args) in inexact["json"]


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = create_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id long, turn int, role string, text string",
    )
    (record,) = collect_dicts(format_conversations(text_only_df, {}))
    assert record["json"] == '{"messages":[{"content":"hi","role":"user"}]}'
    assert collect_formatted_chats(spark, []) == []


def test_validates_nested_json_schemas(spark):
    valid = [
        '{"city":"x"}',
        '{"city":"x","days":null}',
        '{"city":"x","days":7.0,"units":[]}',
    ]
    valid += ['{"city":"x","units":["C",1,{"a":2,"b":1}]}']
    invalid = [
        "[]",
        '"x"',
        "null",
        '{"city":1}',
        '{"city":""}',
        '{"city":"123456789"}',
        '{"City":"x"}',
    ]
    invalid += [f'{{"city":"x","days":{days}}}' for days in ("0", "8", "1.5", '"2"')]
    invalid += [
        f'{{"city":"x",{field}}}'
        for field in ('"units":["1"]', '"units":"C"', '"other":1')
    ]
    texts_df = create_df(spark, [(text,) for text in valid + invalid], "text string")
    accepted_df = texts_df.filter(
        matches_schema(parse_json_strict(F.col("text")), LOOKUP_TOOL_SCHEMA)
    )
    assert {row["text"] for row in collect_dicts(accepted_df)} == set(valid)
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(F.col("text"), {"oneOf": []})
