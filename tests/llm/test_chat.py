"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.chat import (
    format_conversations,
    parse_formatted_turns,
    extract_trained_texts,
)
from edgeloom.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnSource,
    Layout,
    normalize_turns,
    detect_layouts,
)
from tests.support import collect_by_id, frame, get_executed_plan

TURNS_SCHEMA = "conv_id BIGINT, position BIGINT, step INT, role STRING, text STRING"
ASK = ("user", "Why?")
ANSWER = ("assistant", "So.")
SYSTEM = ("system", "Be brief.")


def messages(*turns):
    return [{"role": role, "content": text} for role, text in turns]


EXAMPLES = [
    (
        {"messages": messages(SYSTEM, ASK, ANSWER), "meta": {"role": 1}},
        [SYSTEM, ASK, ANSWER],
    ),
    (
        {
            "system": SYSTEM[1],
            "messages": messages(("user", [{"text": "Wh"}, {"text": "y?"}])),
        },
        [SYSTEM, ASK],
    ),
    ({"messages": messages(("tool", None), (None, 7))}, [("tool", ""), ("", "7")]),
    (
        {
            "conversations": [
                {"from": "human", "value": "Why?"},
                {"value": "So.", "from": "gpt"},
            ]
        },
        [ASK, ANSWER],
    ),
    ({"completion": "So.", "prompt": "Why?", "system": None}, [ASK, ANSWER]),
    (
        {"prompt": messages(SYSTEM, ASK), "completion": messages(ANSWER)},
        [SYSTEM, ASK, ANSWER],
    ),
    ({"instruction": "Why?", "input": "", "output": "So."}, [ASK, ANSWER]),
    (
        {"instruction": "Sum", "input": "1 2", "output": "So."},
        [("user", "Sum\n\n1 2"), ANSWER],
    ),
    ({"question": "Why?", "answer": "So.", "id": 4}, [ASK, ANSWER]),
    ({"role": "human", "text": "[1, 2]"}, [("human", "[1, 2]")]),
]


def make_records_df(spark, texts):
    rows = [(conv_id, 0, text, "junk") for conv_id, text in enumerate(texts)]
    return frame(
        spark, rows, "conv_id BIGINT, position INT, record STRING, layout STRING"
    )


def read_back(turns_df):
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    formatted_df = format_conversations(turns_df)
    parsed_df = formatted_df.select(
        "conv_id",
        parse_formatted_turns(formatted),
        extract_trained_texts(formatted, spans),
    )
    return parsed_df.orderBy("part")


def merge_chat_parts(parts_df):
    chats = {}
    for conv_id, turns, trained_texts in parts_df.collect():
        prior_turns, prior_trained_texts = chats.get(conv_id, ([], []))
        chats[conv_id] = prior_turns + turns, prior_trained_texts + trained_texts
    return chats


def test_normalizes_mixed_layouts_without_python_udfs(spark):
    result = read_back(
        normalize_turns(make_records_df(spark, [json.dumps(r) for r, _ in EXAMPLES]))
    )
    actual = {conv_id: turns for conv_id, (turns, _) in collect_by_id(result).items()}
    assert actual == {conv_id: turns for conv_id, (_, turns) in enumerate(EXAMPLES)}
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_unknown_records_have_no_layout_until_one_is_declared(spark):
    nested_json = json.dumps({"data": {"q": "Why?", "a": {"best": "So."}}})
    records_df = make_records_df(
        spark, [nested_json, None, "", "{broken", "[]", "3", '{"messages": []}']
    )
    assert {
        row.layout for row in detect_layouts(records_df).select("layout").collect()
    } == {None}

    sources = FieldTurnSource("user", ("data.q",)), FieldTurnSource(
        "assistant", ("data.a.best",)
    )
    layouts = [*LAYOUTS, Layout("quiz", ("data.q", "data.a.best"), (), sources)]
    assert collect_by_id(read_back(normalize_turns(records_df, layouts))) == {
        0: ([ASK, ANSWER], ["So."])
    }
    with pytest.raises(ValueError, match="same field paths"):
        detect_layouts(records_df, [*layouts, layouts[-1]])


def test_chat_template_escapes_delimiters_and_sets_loss_spans(spark):
    turns_df = frame(
        spark,
        [(1, 0, 0, "user", "é ###"), (1, 1, 0, "assistant", "a</turn>")],
        TURNS_SCHEMA,
    )
    expected = "### user:\né \\h</turn>\n### assistant:\na\\e</turn>\n"
    assert collect_by_id(format_conversations(turns_df)) == {
        1: (0, expected, [(38, 3)])
    }


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ":",
        ":\n",
        *"bhen é\U0001f35c\0",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    chats[-1] = [("assistant", "long é " * 50_000)] + [ANSWER] * 2_000
    rows = [
        (conv_id, n, 0, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    assert merge_chat_parts(read_back(frame(spark, rows[::-1], TURNS_SCHEMA))) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    }


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [(1, None, 0, *ASK), (1, 0, 0, *ASK), (1, 0, 0, *ANSWER), (1, 0, 0, *ANSWER)]
    rows += [(2, None, None, None, None), (None, 0, 0, *ASK)]
    turns_df = frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS end", "2 AS header", "3 AS formatted"
    )
    assert merge_chat_parts(read_back(turns_df)) == {
        1: ([ANSWER, ANSWER, ASK, ASK], ["So.", "So."]),
        2: ([("", "")], []),
    }
    assert read_back(normalize_turns(make_records_df(spark, []))).collect() == []


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = frame(
        spark, [(1, position, 0, *ANSWER) for position in range(25)], TURNS_SCHEMA
    )
    parts_df = format_conversations(turns_df, part_positions=10)
    assert collect_by_id(parts_df.selectExpr("part", "size(loss_spans)")) == {
        0: 10,
        1: 10,
        2: 5,
    }
