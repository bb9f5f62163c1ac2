"""Test that all supported record layouts normalize to the same turns. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from pickrank.llm import chat
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import table, with_clashing_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
MULTIPART_MESSAGE = {
    "role": "user",
    "content": [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ],
}
RECORD_CASES = [
    ({"messages": MESSAGES, "prompt": "Q", "meta": {"id": [1]}}, "messages", EXCHANGE),
    (
        {"messages": [MULTIPART_MESSAGE, MESSAGES[1]]},
        "content_parts",
        [("user", "Q?"), EXCHANGE[1]],
    ),
    (
        {"messages": [{"role": None, "content": None}, None]},
        "messages",
        [("", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "from_value",
        EXCHANGE,
    ),
    (
        {"dialogue": {"turns": [{"speaker": {"role": "tool"}, "utterance": 7}]}},
        "dialogue",
        [("tool", "7")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"output": "A", "input": "x", "instruction": "Q"},
        "instruction",
        [("user", "Q\n\nx"), EXCHANGE[1]],
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "prompt_completion",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"question": '{"a": 1}', "answer": "A"},
        "question_answer",
        [("user", '{"a": 1}'), EXCHANGE[1]],
    ),
    ({"messages": []}, None, []),
    ({"title": "Q"}, None, []),
    ([1, 2], None, []),
]


def make_records_df(spark, records):
    return with_clashing_columns(
        spark.createDataFrame(list(records), "conv_id BIGINT, record STRING")
    )


def test_normalizes_supported_layouts_and_edge_case_rows(spark):
    rows = [
        (conv_id, json.dumps(record))
        for conv_id, (record, _, _) in enumerate(RECORD_CASES)
    ]
    result_df = chat.normalize_turns(
        make_records_df(spark, [*rows, rows[0], (None, None), (None, ""), (-1, "{cut")])
    )
    expected = [
        (conv_id, layout, turns)
        for conv_id, (_, layout, turns) in enumerate(RECORD_CASES)
    ]
    assert_same_rows(
        [
            (conv_id, layout, [tuple(turn.values()) for turn in turns])
            for conv_id, _, layout, turns in collect_rows(result_df)
        ],
        [*expected, expected[0], (None, None, []), (None, None, []), (-1, None, [])],
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    records = [
        '{"a": [{"b": 1}, {"c": {"d": 2}}]}',
        '{"a": [{"c": {"d": "x"}, "b": null}]}',
        '{"a": {"b": 1}}',
    ]
    catalog_df = chat.build_schema_catalog(
        make_records_df(spark, enumerate(records))
    ).select("paths", "records")
    assert_same_rows(
        catalog_df, [(["a", "a[].b", "a[].c", "a[].c.d"], 2), (["a", "a.b"], 1)]
    )


def test_applies_chat_template_to_custom_layout(spark):
    layouts = [chat.FixedTurns("ticket", ("ticket.body",), "reply")]
    formatted_df = chat.format_chats(
        make_records_df(spark, [(1, '{"ticket": {"body": "📈"}, "reply": "<|x"}')]),
        layouts,
    )
    text = "<|im_start|>user<|im_sep|>📈<|im_end|>\n<|im_start|>assistant<|im_sep|><\\|x<|im_end|>\n"
    assert collect_rows(formatted_df.select("formatted", "loss_spans")) == [
        (text, [{"start": 69, "end": 73}])
    ]


def test_delimiter_injection_cannot_alter_turns_or_loss_mask(spark):
    fragments = [
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
        "assistant",
        *"<|\\>\n📈\ufeff$ a",
    ]
    rng = random.Random(2)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n_turns)
        ]
        for n_turns in [1, 2, 5] * 200
    ]
    chats += [
        [("assistant", random_text()) for _ in range(20_000)],
        [("assistant", "<" + "\\" * 1_000_000)],
    ]
    records = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in turns]}
        )
        for turns in chats
    ]
    formatted_df = chat.format_chats(make_records_df(spark, enumerate(records)))
    text_col = F.col("formatted")
    actual = collect_rows(
        formatted_df.select(
            "conv_id",
            chat.parse_turns(text_col),
            chat.extract_loss_text(text_col, F.col("loss_spans")),
        )
    )
    assert len(actual) == len(chats)
    for conv_id, turns, loss_text in actual:
        assert [tuple(turn.values()) for turn in turns] == chats[conv_id]
        assert loss_text == "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )


def test_builds_records_from_one_row_per_turn(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "assistant", None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
    ]
    rows += [(None, 0, None, "x")] * 2
    records_df = chat.records_from_turns(
        with_clashing_columns(table(spark, "conversations", rows))
    )
    result_df = chat.normalize_turns(records_df).select(
        "conv_id", "turns.role", "turns.text"
    )
    expected_first = (1, ["user", "user", "assistant", "user"], ["a", "b", "", "last"])
    assert_same_rows(result_df, [expected_first, (None, ["", ""], ["x", "x"])])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(chat.records_from_turns(table(spark, "conversations", []))) == []
    )
    assert collect_rows(chat.format_chats(make_records_df(spark, []))) == []
