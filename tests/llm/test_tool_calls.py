import json
import random

import pytest
from pyspark.sql.functions import array_join, lit, parse_json

from reelwright.llm.json_schema import get_nesting_depth, violations
from reelwright.llm.tool_calls import build_chat_documents, link_tool_calls
from reelwright.operators.frames import create_summary_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

# All chats and tools in these tests are synthetic.
MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {
    "any": {},
    "weather": {"properties": {"days": {"type": "integer"}}, "required": ["city"]},
}

TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 4, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "price": {"type": ["number", "null"]},
        "unit": {"enum": ["c", 1, {"a": 1, "b": 2}]},
        "sure": {"const": True},
        "stops": {
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "type": "object",
                "required": ["at"],
                "additionalProperties": {"type": "array"},
            },
        },
    },
}
VIOLATIONS = {
    '{"city": "Oslo", "days": 7.0, "price": null, "unit": {"b": 2, "a": 1}, "sure": true}': "",
    '{"city": "Rome", "price": 3, "stops": [{"at": []}]}': "",
    '{"days": 1.5, "price": "3", "a.b": 1}': (
        "required:$.city type:$.days type:$.price unexpected:$.a.b"
    ),
    '{"city": "é", "days": 0, "unit": "1"}': (
        "enum:$.unit minLength:$.city minimum:$.days pattern:$.city"
    ),
    '{"city": "Paris", "days": 8, "sure": 1}': "const:$.sure maxLength:$.city maximum:$.days",
    '{"city": null, "days": "9", "stops": []}': "minItems:$.stops type:$.city type:$.days",
    '{"city": "Ely", "stops": [{"at": 1}, {}, null]}': (
        "maxItems:$.stops required:$.stops[1].at type:$.stops[0].at type:$.stops[2]"
    ),
    "[]": "type:$",
}


def make_message(turn, role, text, conv_id=1):
    return conv_id, turn, role, text, None, None


def calls(turn, *call_specs, text=None, conv_id=1):
    tool_calls = [dict(zip(("id", "name", "arguments"), call)) for call in call_specs]
    return conv_id, turn, "assistant", text, tool_calls, None


def make_tool_response(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$ref": dep_id} for dep_id in dependency_ids]}),
    )


def link(spark, rows):
    messages_df = with_conflicting_columns(
        create_summary_df(spark, rows, MESSAGES_SCHEMA)
    ).repartition(3)
    return link_tool_calls(messages_df, TOOLS).orderBy("conv_id", "position")


def canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_reports_each_schema_violation_with_its_path(spark):
    values_df = create_summary_df(
        spark, [(value,) for value in VIOLATIONS], "value string"
    )
    schema = parse_json(lit(json.dumps(TRIP_SCHEMA)))
    violations_col = violations(
        parse_json("value"), schema, lit(get_nesting_depth(TRIP_SCHEMA))
    )
    assert (
        dict(
            collect_rows(values_df.withColumn("found", array_join(violations_col, " ")))
        )
        == VIOLATIONS
    )


def test_chat_is_reordered_and_serialised_as_canonical_json(spark):
    rows = [
        make_message(0, "user", 'Rain in "Århus"?\n😀'),
        calls(
            1,
            make_dependent_call("b", "a"),
            ("a", "weather", '{ "days": 2.0, "city": "\\u00c5" }'),
            text="",
        ),
        make_tool_response(2, "b"),
        make_tool_response(3, "a", "wet"),
        make_message(4, "assistant", "Yes."),
    ]
    first_call = {"id": "a", "name": "weather", "arguments": {"city": "Å", "days": 2}}
    second_call = {"id": "b", "name": "any", "arguments": {"inputs": [{"$ref": "a"}]}}
    messages = [
        {"role": "user", "content": 'Rain in "Århus"?\n😀'},
        {"role": "assistant", "content": ""},
        {"role": "assistant", "tool_calls": [first_call]},
        {"role": "tool", "tool_call_id": "a", "name": "weather", "content": "wet"},
        {"role": "assistant", "tool_calls": [second_call]},
        {"role": "tool", "tool_call_id": "b", "name": "any", "content": "done"},
        {"role": "assistant", "content": "Yes."},
    ]
    expected = (1, 0, 7, 2, 2, True, (), canonical_json({"messages": messages}))
    assert collect_rows(build_chat_documents(link(spark, rows * 2))) == [expected]


def test_calls_are_topologically_sorted_in_random_dags(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(30):
        call_ids = [f'c"{number}' for number in rng.sample(range(99), conv_id + 1)]
        for index, call_id in enumerate(call_ids):
            dependencies[conv_id, call_id] = rng.sample(
                call_ids[:index], min(index, rng.randrange(3))
            )
        rng.shuffle(call_ids)
        rows.append(
            calls(
                5,
                *(
                    make_dependent_call(call_id, *dependencies[conv_id, call_id])
                    for call_id in call_ids
                ),
                conv_id=conv_id,
            )
        )
        rows += [
            make_tool_response(rng.randrange(9), call_id, conv_id=conv_id)
            for call_id in call_ids
        ]
    linked_rows = collect_rows(
        link(spark, rows), "conv_id", "call_id", "kind", "position", "problems"
    )
    positions = {row[:3]: row[3] for row in linked_rows}
    assert len(linked_rows) == 2 * len(dependencies) and not any(
        row[4] for row in linked_rows
    )
    for (conv_id, call_id), dependency_ids in dependencies.items():
        assert (
            positions[conv_id, call_id, "result"]
            == positions[conv_id, call_id, "call"] + 1
        )
        assert all(
            positions[conv_id, dep_id, "result"] < positions[conv_id, call_id, "call"]
            for dep_id in dependency_ids
        )


def test_reports_all_problems_without_dropping_rows(spark):
    rows = [
        make_message(0, "robot", "hello"),
        make_message(None, None, None),
        calls(
            1,
            make_dependent_call("a", "b"),
            make_dependent_call("b", "a"),
            ("c", "weather", '{"days": "2"}'),
        ),
        calls(
            2,
            ("c", "other", "{oops"),
            (None, "any", None),
            make_dependent_call("d", "e"),
            make_dependent_call("f", "?"),
        ),
        calls(3, make_dependent_call("e", "c")),
        *(make_tool_response(4, call_id) for call_id in "abcdf"),
        make_tool_response(5, "c"),
        make_tool_response(6, "z"),
        make_tool_response(7, None),
        make_tool_response(1, "e", conv_id=None),
    ]
    assert collect_rows(link(spark, rows), "turn", "kind", "call_id", "problems") == [
        (1, "result", "e", ("orphan_result",)),
        (0, "text", None, ("unknown_role",)),
        (1, "call", "c", ("required:$.city", "type:$.days")),
        (4, "result", "c", ()),
        (5, "result", "c", ("repeated_result",)),
        (1, "call", "a", ("circular_dependency",)),
        (4, "result", "a", ()),
        (1, "call", "b", ("circular_dependency",)),
        (4, "result", "b", ()),
        (2, "call", "c", ("malformed_arguments", "repeated_id", "unknown_tool")),
        (2, "call", None, ("malformed_arguments", "missing_id", "unanswered")),
        (2, "call", "d", ("unknown_dependency",)),
        (4, "result", "d", ()),
        (2, "call", "f", ("unknown_dependency",)),
        (4, "result", "f", ()),
        (3, "call", "e", ("unanswered",)),
        (6, "result", "z", ("orphan_result",)),
        (7, "result", None, ("orphan_result",)),
        (None, "text", None, ("missing_text", "unknown_role")),
    ]


@pytest.mark.parametrize("length", [0, 2_500])
def test_paginates_long_chat_without_tool_columns_losslessly(spark, length):
    texts = [f"line {turn}" if turn else "x" * 2_000_000 for turn in range(length)]
    rows = [(7, turn // 2, "user", text) for turn, text in enumerate(texts)]

    def collect_pages(input_rows):
        messages_df = create_summary_df(
            spark, input_rows, "conv_id long, turn long, role string, text string"
        )
        documents_df = build_chat_documents(
            link_tool_calls(messages_df, {}), 100
        ).orderBy("page")
        return [
            json.loads(page)["messages"]
            for (page,) in collect_rows(documents_df, "document")
        ]

    pages = collect_pages(rows)
    assert pages == collect_pages(rows[::-1])
    assert list(map(len, pages)) == [100] * (length // 100)
    turn_by_text = {text: turn for _, turn, _, text in rows}
    assert [
        turn_by_text.pop(message["content"]) for page in pages for message in page
    ] == [row[1] for row in rows]
