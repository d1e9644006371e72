"""Tests for chat event replay and lossless conversation formatting. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from candlemill.llm.chat import (
    CONTROL_STRINGS,
    fold_events,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from candlemill.llm.queries import compute_conversation_digests
from candlemill.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, as_if_large, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def log(spark, events: list[tuple]):
    shuffled = Random(0).sample(events, len(events))
    return with_conflicting_columns(
        create_local_df(spark, shuffled, EVENT_SCHEMA)
    ).coalesce(3)


def to_events(conversations: dict) -> list[tuple]:
    return [
        (conv_id, turn, 0, 0, "message", role, text)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]


def reference_replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        if kind in ("message", "delta", "edit", "regenerate", "delete"):
            old_role, old_text, deleted = messages.get(tuple(key), ("", "", False))
            text = (old_text if kind == "delta" else "") + (text or "")
            messages[tuple(key)] = (
                role or old_role,
                text,
                deleted if kind == "delta" else kind == "delete",
            )
    return [
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    ]


def test_formats_streamed_edited_and_regenerated_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Wha"),
        (1, 0, 0, 4, "edit", None, "Hello </s>"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hi 😀"),
        (1, 1, 0, 6, "delta", None, "Hi 😀"),
        (1, 1, 0, 7, "delta", None, " [INST]"),
        (1, 2, 0, 8, "message", "user", "oops"),
        (1, 2, 0, 9, "delete", None, None),
        (1, None, 1, 10, "message", "tool", "b"),
        (1, None, 0, None, "message", None, "a"),
    ]
    expected = "<s>[INST]Hello &lt;/s>[/INST][ASST]Hi 😀 &#91;INST]</s>[ROLE][TEXT]a[/ROLE][ROLE]tool[TEXT]b[/ROLE]"
    (conversation,) = format_conversations(log(spark, events)).collect()
    assert conversation.formatted == expected and conversation.piece is None
    assert [expected[start:stop] for start, stop in conversation.loss_spans] == [
        "Hi 😀 &#91;INST]"
    ]


def test_concatenated_pieces_are_independent_of_piece_size_and_turn_numbers(spark):
    events = [
        (1, 255, 0, 0, "message", "user", "q"),
        (1, 256, 0, 1, "message", "assistant", "a"),
    ]
    events += [
        (1, 7, 0, 2, "delete", "assistant", "gone"),
        *((1, 256, 0, 3, "delta", None, text) for text in "cb"),
    ]
    for piece_size, count in ((256, 1), (1, 3)):
        pieces = (
            format_conversations(log(spark, events), piece_size)
            .orderBy("piece")
            .collect()
        )
        assert (
            len(pieces) == count
            and "".join(row.formatted for row in pieces)
            == "<s>[INST]q[/INST][ASST]abc</s>"
        )
        assert [
            row.formatted[start:stop]
            for row in pieces
            for start, stop in row.loss_spans
        ] == ["abc"]


def test_fold_events_matches_sequential_replay(spark):
    rng = Random(1)
    kinds = [
        "message",
        "delta",
        "delta",
        "delta",
        "edit",
        "regenerate",
        "delete",
        "typing",
        None,
    ]
    choices = (
        [None, *range(30)],
        [None, 0, 1, 300],
        [None, 1],
        kinds,
        [None, "user", "tool"],
        [None, *"abcdef"],
    )
    samples = ([rng.choice(options) for options in choices] for _ in range(1500))
    events = [(*fields[:3], seq, *fields[3:]) for seq, fields in enumerate(samples)]
    with as_if_large(spark):
        assert_rows(
            fold_events(log(spark, events + events[:200])),
            reference_replay_events(events),
        )


def test_texts_with_control_strings_round_trip(spark):
    rng, fragments = Random(2), [
        *CONTROL_STRINGS,
        *"& &amp; &lt; &#91; amp; lt; < [ s> INST] / \\ $1 😀".split(),
        "\n",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def sample_role() -> str:
        return rng.choice(
            ["system", "user", "assistant", "assistant", generate_adversarial_text()]
        )

    conversations = {
        conv_id: [(sample_role(), generate_adversarial_text()) for _ in range(5)]
        for conv_id in range(300)
    }
    conversations[-5] = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    formatted = format_conversations(log(spark, to_events(conversations)))
    text = col("formatted")
    actual = formatted.select(
        "conv_id", parse_turns(text), extract_masked_texts(text, col("loss_spans"))
    ).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns, _ in actual
    } == conversations
    for conv_id, _, masked in actual:
        assert masked == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_long_conversation_is_split_into_pieces_with_single_digest(spark):
    turns = [("assistant" if turn % 2 else "user", f"é{turn}") for turn in range(3000)]
    events = log(spark, to_events({1: turns, None: turns[:1]}))
    pieces = format_conversations(events)
    assert get_physical_plan(pieces).count(") Exchange") == 1
    lengths = [len(row.formatted) for row in pieces.filter("conv_id = 1").collect()]
    with as_if_large(spark):
        digests = {
            row.conv_id: row[1:]
            for row in compute_conversation_digests(events).collect()
        }
    lines = "".join(f"{role}\n{text}\n" for role, text in turns)
    masked = "".join(text for _, text in turns[1::2])
    expected = (
        3000,
        sha256(lines.encode()).hexdigest(),
        len(masked),
        sha256(masked.encode()).hexdigest(),
    )
    assert len(lengths) == 12 and digests[1] == (*expected, sum(lengths))
    assert digests[None][2:4] == (0, sha256().hexdigest())


def test_piece_size_is_bounded_with_duplicate_and_null_turns(spark):
    keys = [*((None, None, i) for i in range(600)), (None, None, None)]
    keys += [*((1, i // 200, i % 200) for i in range(400)), (1, 256, 0), (2, 0, 0)]
    events = log(
        spark,
        [(*key, 0, "message", "assistant", f"m{i}") for i, key in enumerate(keys)] * 2,
    )
    with as_if_large(spark):
        pieces = (
            format_conversations(events)
            .withColumn("turns", parse_turns(col("formatted")))
            .collect()
        )
        digests = {
            row.conv_id: row.loss_sha256
            for row in compute_conversation_digests(events).collect()
        }
    assert max(len(row.turns) for row in pieces) == 256
    pieces.sort(key=lambda row: (row.conv_id or 0, row.piece or 0))
    assert [len(row.turns) for row in pieces] == [256, 256, 89, 256, 145, 1]
    texts = [f"m{i}" for i in range(len(keys))]
    assert [turn.text for row in pieces for turn in row.turns] == texts
    assert digests[None] == sha256("".join(texts[:601]).encode()).hexdigest()


def test_empty_event_log_returns_no_conversations(spark):
    assert compute_conversation_digests(log(spark, [])).isEmpty()
