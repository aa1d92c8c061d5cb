"""All conversations in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, struct

from samplelake.llm import chat_format, chat_layouts, queries
from samplelake.llm.chat_format import Template
from tests.helpers import rows_of

EXCHANGE = [("user", "hi"), ("assistant", "hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]

RECORDS = [
    ({"messages": MESSAGES, "meta": {"prompt": "unrelated"}}, "messages", EXCHANGE),
    ({"prompt": "hi", "messages": MESSAGES}, "prompt_messages", EXCHANGE),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"value": "hello", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"completion": "hello", "prompt": "hi", "system": "be"},
        "prompt_completion",
        [("system", "be"), *EXCHANGE],
    ),
    (
        {"instruction": "hi", "input": "", "output": "hello"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "a", "input": "b", "output": 3},
        "instruction_output",
        [("user", "a\n\nb"), ("assistant", "3")],
    ),
    ({"role": None, "text": None}, "turn_text", [("", "")]),
    ({"prompt": "hi", "answer": "hello"}, None, []),
    ({"messages": "hi"}, None, []),
    (7, None, []),
]


def test_detects_record_layout_from_schema_fingerprint(spark):
    json_strings = [json.dumps(record) for record, _, _ in RECORDS] + ["{cut", None]
    records_df = spark.createDataFrame(
        list(enumerate(json_strings)), "conv_id BIGINT, json STRING"
    )
    turns = sorted(chat_layouts.normalize_turns(records_df, "json").collect())
    expected = [
        (n, layout, *turn)
        for n, (_, layout, record_turns) in enumerate(RECORDS)
        for turn in record_turns
    ]
    assert [
        (turn.conv_id, turn.layout, turn.role, turn.text) for turn in turns
    ] == expected

    unmatched_df = chat_layouts.count_layouts(records_df, "json").filter(
        "layout IS NULL"
    )
    assert rows_of(unmatched_df, "paths", "n_records") == [
        ([], 3),
        (["answer", "prompt"], 1),
        (["messages"], 1),
    ]


def test_custom_layout_reads_nested_struct_columns(spark):
    layout = chat_layouts.Layout(
        "log",
        ("log.lines.who",),
        (chat_layouts.Messages("log.lines", "who", "said.text"),),
    )
    line_sql = "struct('bot' AS who, struct('hi' AS text) AS said)"
    records_df = spark.sql(
        f"SELECT 1 AS conv_id, struct(array({line_sql}) AS lines) AS log"
    )
    turns_df = chat_layouts.normalize_turns(records_df, struct("log"), layouts=[layout])
    assert rows_of(turns_df, "role", "text") == [("bot", "hi")]


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>", ("<s>",))]
)
def test_adversarial_text_round_trips_without_control_token_injection(
    spark, like_a_cluster, template
):
    rng = random.Random(8)
    parts = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\\\n<[>]$é😀\ufeff",
    ]
    roles = ["user", "assistant", "assistant", template.turn_end]
    chats = {
        n: [
            (rng.choice(roles), "".join(rng.choices(parts, k=k % 7)))
            for k in range(n + 1)
        ]
        for n in range(25)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "conv_id INT, position INT, role STRING, text STRING",
    )
    round_trip_df = chat_format.format_chats(turns_df, template).select(
        "conv_id",
        "formatted",
        chat_format.parse_turns(col("formatted"), template),
        chat_format.extract_loss_texts(col("formatted"), col("loss_spans"), template),
    )
    for conv_id, formatted, parsed, loss_texts in round_trip_df.collect():
        expected = chats.pop(conv_id)
        assert parsed == expected and loss_texts == [
            text for role, text in expected if role == "assistant"
        ]
        assert list(map(formatted.count, template.controls)) == [len(expected)] * 3 + [
            0
        ] * len(template.reserved)
    assert not chats


def test_formats_chat_and_includes_turn_end_in_loss_mask(spark):
    rows = [(1, 0, "user", "é</s>"), (1, 1, "assistant", "ok")]
    turns_df = spark.createDataFrame(rows, ["conv_id", "position", "role", "text"])
    chat = chat_format.format_chats(turns_df, learn_turn_end=True).first()
    assert (
        chat.formatted
        == r"<|im_start|>user<|im_sep|>é<\/s><|im_end|><|im_start|>assistant<|im_sep|>ok<|im_end|>"
    )
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_spans] == [
        b"ok<|im_end|>"
    ]


@pytest.mark.parametrize(
    "markers",
    [("##", "<a>", "<b>"), ("<a>", "<a>", "<b>"), ("<a>", "x<a>y", "<b>"), "abc"],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        Template(*markers)


def test_chat_digests_handles_edge_cases(make_table):
    chats = {
        None: [(0, "user", "no id")],
        1: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
            (None, "assistant", "😀"),
        ],
        2: [(0, "assistant", "long " * 4_000_000)],
        3: [(n, "assistant", str(n)) for n in range(5_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in turns[::-1]
    ]
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), next(digests), len(loss_text), next(digests))
        )
    assert (
        rows_of(
            queries.chat_digests(make_table("conversations", rows)).drop(
                "formatted_chars"
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(make_table):
    assert queries.chat_digests(make_table("conversations", [])).collect() == []
