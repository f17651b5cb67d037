"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    format_conversations,
    formatted_text,
    parse_turns,
    summarize_formatted,
)
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_segments_use_template_markers_and_loss_flags(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST] hi")],
    )
    template = replace(
        INSTRUCT_TEMPLATE,
        styles={
            **INSTRUCT_TEMPLATE.styles,
            "assistant": RoleFormat("[BOT]", "</s>", True, True),
        },
    )
    (row,) = format_conversations(turns, template).collect()
    assert row.valid and row.segments == [
        *[
            ("<s>", False),
            ("[INST]", False),
            ("[\\INST] hi", False),
            ("[/INST]", False),
        ],
        *[("[BOT]", False), ("a\\\\b<\\/s>", True), ("</s>", True)],
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_role_state_machine_matches_reference_regex(spark, turns_per_part):
    sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLES, repeat=length)
    ]
    turns = [
        (n, turn, ROLES[role], "x")
        for n, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    formatted = format_conversations(
        create_df(spark, TURNS_SCHEMA, turns), turns_per_part=turns_per_part
    )
    valid_prefix_lengths = [
        re.match("s?(u(a[ut])*a?)?", sequence).end() for sequence in sequences
    ]
    assert collect_sorted_rows(
        formatted.select("conv_id", "legal_turns", "in_order", "valid").distinct()
    ) == [
        (
            n,
            valid_prefix_lengths[n],
            valid_prefix_lengths[n] == len(sequence),
            bool(re.fullmatch("s?u(a[ut])*a", sequence)),
        )
        for n, sequence in enumerate(sequences)
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_texts_and_roles_containing_markers_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        *"\\[]</>$\n😀",
        "INST]",
        "[/INST",
        "\\[",
        "$1",
    ]

    def generate_noise() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice([*ROLES.values(), generate_noise()]), generate_noise())
            for _ in range(1 + n % 7)
        ]
        for n in range(200)
    ]
    turns = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    summary = summarize_formatted(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, turns[::-1]), turns_per_part=turns_per_part
        )
    )
    assert collect_sorted_rows(summary, *DIGEST_COLUMNS) == [
        compute_expected_digests(n, chat) for n, chat in enumerate(chats)
    ]
    assert not uses_python_udf(summary)


def test_large_conversation_is_split_into_bounded_parts(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = (
        spark.range(20_000)
        .select(F.lit(1), "id", role, F.lit("x"))
        .toDF("conv_id", "turn", "role", "text")
    )
    formatted = format_conversations(turns, turns_per_part=1000)
    turn_count = F.size(parse_turns(formatted_text(F.col("segments"))))
    assert collect_sorted_rows(
        formatted.select("part", "parts", turn_count, "valid")
    ) == [(n, 20, 1000, True) for n in range(20)]


def test_parts_stay_bounded_with_duplicate_or_null_turn_numbers(large_tables):
    messages = [
        (role, f"text {n % 40}") for n in range(100) for role in ("user", "assistant")
    ] + [("user", "same")] * 95
    chats = {
        1: [(3, *turn) for turn in messages] + [(4, "user", "a"), (900, "user", "b")],
        2: [(0, "user", "alone")],
    }
    chats[None] = [(None, *turn) for turn in messages]
    turns = create_df(
        large_tables,
        TURNS_SCHEMA,
        [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat],
    )
    formatted = format_conversations(turns, turns_per_part=16)
    max_part_sizes = formatted.groupBy("conv_id", "parts").agg(
        F.max(F.size(parse_turns(formatted_text(F.col("segments")))))
    )
    assert collect_sorted_rows(max_part_sizes) == [
        (1, 20, 16),
        (2, 1, 1),
        (None, 19, 16),
    ]
    expected = [
        compute_expected_digests(conv_id, [turn[1:] for turn in sorted(chat)])
        for conv_id, chat in chats.items()
    ]
    assert (
        collect_sorted_rows(summarize_formatted(formatted), *DIGEST_COLUMNS) == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = "[INST]\\ " * 200_000
    turns = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, -3, "user", "b"),
        (1, -3, "user", "a"),
    ]
    turns += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (None, 0, "user", ""),
        (None, 1, "assistant", None),
    ]
    summary = summarize_formatted(
        format_conversations(
            with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns))
        )
    )
    assert collect_sorted_rows(summary, *DIGEST_COLUMNS, "valid") == [
        (
            *compute_expected_digests(
                1, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
            ),
            False,
        ),
        (*compute_expected_digests(2, [("assistant", long_text)] * 2), False),
        (*compute_expected_digests(None, [("user", ""), ("assistant", "")]), True),
    ]
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [{"begin": "#"}, {"begin": "[INST]"}, {"begin": "]x"}, {"accepting": {"lost"}}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **changes)
