"""Test chat layout mapping and formatting with exact round trips. All conversations are synthetic."""

import json
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from faultcast.errors import InvalidInputError
from faultcast.llm.audits import audit_conversations
from faultcast.llm.chat import ChatTemplate, format_conversations
from faultcast.llm.chat_layouts import Layout, TurnSpec, with_turns
from faultcast.llm.queries import chat_round_trip, read_corpus
from tests.llm import plain

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<|>/s\\\n[é", "assistant"]), max_size=8
).map("".join)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def to_records(turns_df):
    return turns_df.selectExpr(
        "*", "struct(role, text) AS record", "1 AS block", "2 AS turns"
    )


def compute_digests(turns):
    target_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        plain.sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(target_text),
        plain.sha256(target_text),
    )


def convert_records(spark, records, **options):
    rows = [
        (record if isinstance(record, str | None) else json.dumps(record), 1)
        for record in records
    ]
    return with_turns(
        spark.createDataFrame(rows, "record string, layout int"), **options
    ).collect()


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=5
    )
)
def test_adversarial_text_cannot_inject_or_drop_turns(turns):
    formatted, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(formatted)) == turns
    assert [TEMPLATE.unescape(formatted[a:b]) for a, b in spans] == [
        t for role, t in turns if role == "assistant"
    ]
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_corpus_round_trip(spark, corpus):
    expected = defaultdict(list)
    for row in sorted(
        plain.read_table(corpus, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    rows = chat_round_trip(
        to_records(read_corpus(spark, corpus, "conversations"))
    ).collect()
    assert {row.conv_id: row[1:5] for row in rows} == {
        key: compute_digests(turns) for key, turns in expected.items()
    }


def test_all_layouts_map_to_same_turns(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Q\n\nR"},
                {"role": "assistant", "content": [{"text": "4"}]},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q\n\nR"},
                {"from": "gpt", "value": "4"},
            ],
            "prompt": "other",
        },
        {"instruction": "Q", "input": "R", "output": "4", "system": None},
        {"instruction": "Q\n\nR", "context": "", "response": "4"},
        {"prompt": "Q\n\nR", "completion": "4", "meta": {"tags": [{"id": 1}]}},
        {"question": "Q\n\nR", "answer": 4},
    ]
    rows = convert_records(spark, records)
    assert (
        len({row.fingerprint for row in rows})
        == len({row.layout for row in rows})
        == len(records)
    )
    assert {tuple(row.turns) for row in rows} == {
        (("user", "Q\n\nR"), ("assistant", "4"))
    }


def test_unknown_records_pass_through_unmapped_until_fingerprint_is_pinned(spark):
    records = [{"q": {"body": "hi\ud800"}, "n": 1}, {"n": None, "q": {"body": "ho"}}]
    records += [None, "", "{broken", "[" * 100_000]
    rows = convert_records(spark, records)
    assert [(row.layout, row.turns) for row in rows] == [(None, None)] * len(records)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    pinned = {rows[0].fingerprint: Layout("own", (), (TurnSpec(("q.body",), "user"),))}
    rows = convert_records(spark, records[:3], pinned=pinned)
    assert [row.turns for row in rows] == [[("user", "hi?")], [("user", "ho")], None]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "</s>\\" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, -5000, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    actual = chat_round_trip(
        to_records(spark.createDataFrame(rows, TURN_SCHEMA))
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == {
        1: compute_digests(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: compute_digests([("assistant", long_text), ("assistant", "")]),
    }


def test_large_conversation_is_rendered_in_bounded_chunks(spark):
    turns = [(("user", "assistant")[n % 2], f"text {n}") for n in range(5000)]
    records_df = to_records(
        spark.createDataFrame(
            [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
        )
    )
    chunks_df = format_conversations(
        with_turns(records_df), block_turns=300, piece_chars=1000
    )
    assert chunks_df.selectExpr("max(length(text))").first()[0] < 3000
    assert audit_conversations(chunks_df).first()[1:5] == compute_digests(turns)


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert (
        chat_round_trip(to_records(spark.createDataFrame([], TURN_SCHEMA))).collect()
        == []
    )
    with pytest.raises(InvalidInputError):
        ChatTemplate(closing="\n")
