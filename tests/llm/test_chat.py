"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from lessonlens.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.support import create_df, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digests(turns):
    """Compute the expected counts and digests for a conversation of (role, text) pairs."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_multimodal_parts_become_ordered_placeholders(spark):
    part_schema = "type string, text string, uri string, width int, height int, seconds double, pages int"
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 28, "height": 15},
        {"type": "text", "text": "Is é <|image|>?"},
        {"type": "audio", "uri": "cat.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "Yes"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        None,
    ]
    turns_df = create_df(
        spark,
        f"conv_id long, turn long, role string, parts array<struct<{part_schema}>>",
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", [{"type": "image"}]),
        ],
    )
    columns = ["formatted", "n_tokens", "loss_spans", "attachments"]
    [(formatted, n_tokens, spans, attachments)] = rows(
        format_conversations(turns_df), *columns
    )
    assert formatted == (
        "<s>user<|says|><|image|>\nIs é <\\|image|>?\n<|audio|></s>"
        "<s>assistant<|says|>Yes\n<|document|>\n</s><s>user<|says|><|image|></s>"
    )
    assert [formatted[span["start"] :][: span["length"]] for span in spans] == [
        "Yes",
        "",
    ]
    assert [(a["turn"], a["type"], a["uri"], a["tokens"]) for a in attachments] == [
        (0, "image", "cat.png", 4),
        (0, "audio", "cat.wav", 38),
        (1, "document", "cats.pdf", 512),
        (2, "image", None, 256),
    ]
    assert all(
        formatted[a["start"] :].startswith(f"<|{a['type']}|>") for a in attachments
    )
    assert n_tokens == 4 + 3 + 38 + 1 + 512 + 256


def test_arbitrary_text_round_trips_across_segments(spark):
    rng = Random(6)
    near_misses = ["/s>", "INST]", "<\\/s>", "<\\\\s>"]
    fragments = [*ChatTemplate().controls, *near_misses, *"<[\\\n $1é\U0001f600"]
    roles = ["user", "assistant", "assistant</s>", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(rng.randrange(1, 40))
        ]
        for conv_id in range(30)
    }
    turns = [
        (c, n, *turn)
        for c, conv in conversations.items()
        for n, turn in enumerate(conv, start=-3)
    ]
    rng.shuffle(turns)
    segments_df = format_conversations(
        create_df(spark, TURN_SCHEMA, turns), turns_per_segment=4
    )
    digests_df = compute_conversation_digests(segments_df)
    assert "Python" not in digests_df._jdf.queryExecution().executedPlan().toString()
    assert {row[0]: row[1:5] for row in rows(digests_df)} == {
        c: digests(conv) for c, conv in conversations.items()
    }
    for formatted, n_turns in rows(segments_df, "formatted", "n_turns"):
        assert formatted.count("</s>") == n_turns <= 4 and "[INST]" not in formatted


def test_segments_include_conversation_segment_count(spark, no_broadcast, crowded):
    turn_ids = {1: [0, 1], 2: [6, 7], 3: [0, None], 4: [None], None: range(60)}
    turns = [
        (conv_id, n, "assistant", f"t{n}")
        for conv_id, ids in turn_ids.items()
        for n in ids
    ]
    segments_df = format_conversations(
        create_df(spark, TURN_SCHEMA, turns), turns_per_segment=2
    )
    expected_counts = {(1, 1), (2, 1), (3, 2), (4, 1), (None, 30)}
    assert set(rows(segments_df, "conv_id", "n_segments")) == expected_counts
    actual = rows(compute_conversation_digests(segments_df))
    expected = {
        c: digests([("assistant", f"t{n}") for n in ids]) for c, ids in turn_ids.items()
    }
    assert (
        len(actual) == len(turn_ids)
        and {row[0]: row[1:5] for row in actual} == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = "a < b " * 200_000
    schema = f"{TURN_SCHEMA}, parts long, formatted long, segment string"
    turns = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 1, None, None),
        (None, 2, "assistant", long_text),
    ]
    formatted_df = format_conversations(
        create_df(spark, schema, [(*turn, 1, 2, "x") for turn in turns])
    )
    expected_turns = [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]
    expected_turns += [("assistant", long_text), ("assistant", "last")]
    [actual] = rows(compute_conversation_digests(formatted_df))
    assert actual == (
        None,
        *digests(expected_turns),
        sum(len(f"<s>{r}<|says|>{t}</s>") for r, t in expected_turns),
    )
    assert (
        rows(
            compute_conversation_digests(
                format_conversations(create_df(spark, schema, []))
            )
        )
        == []
    )


def test_rejects_control_tokens_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<SYS>>")
