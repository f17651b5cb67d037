"""Format conversations for training, with a loss mask, using only Spark SQL.

A template defines a finite-state machine over roles, plus the markers and loss flag for each role's turns. Long
conversations are never collected in a single task: they are split into parts, each part is run through the state
machine from every possible start state, and only the resulting small transition tables are composed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.ordering import assign_sorted_chunks
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import save

_ESCAPE_CHAR = "\\"
_REJECTED_STATE = -1


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the loss mask includes the text and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed turn order and output format for conversations.

    transitions: maps each state to its allowed roles and their next states. The first entry is the initial state.
    accepting: the states in which a conversation may end.
    styles: the format of each role's turns.
    begin: the marker before the first turn.
    other_role: fallback markers for a role without a style: before its name, before its text and after its text.

    Markers must be at least two characters long, contain no backslash and not overlap each other, so that escaped
    text can never contain a marker.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    styles: Mapping[str, RoleFormat]
    begin: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if unknown_states := (target_states | self.accepting) - set(self.transitions):
            raise ValueError(
                f"states without an entry in the transitions: {sorted(unknown_states)}"
            )
        opening_markers = [
            self.begin,
            self.other_role[0],
            *(style.opening for style in self.styles.values()),
        ]
        if len(set(opening_markers)) < len(opening_markers):
            raise ValueError("each role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or _ESCAPE_CHAR in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told from text or from {other!r}"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = {
            marker
            for style in self.styles.values()
            for marker in (style.opening, style.closing)
        }
        return sorted({self.begin, *self.other_role, *role_markers})


INSTRUCT_TEMPLATE = ChatTemplate(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
    styles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Escape `text` by doubling backslashes and inserting a backslash after the first character of each marker."""
    return F.regexp_replace(
        text,
        f"(?s)(?={_build_alternation_regex([_ESCAPE_CHAR, *template.markers])}).",
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Validate and format `turns_df` (conv_id, turn, role, text), returning one row per conversation part.

    A part spans `turns_per_part` consecutive turn numbers and contains at most that many turns, even if numbers are
    duplicated or missing. Only very long conversations therefore produce more than one row. Output columns:
        conv_id, part, parts: the conversation id, the zero-based part index and the total number of parts.
        segments: (text, loss) pairs. Concatenating their texts across all parts gives the formatted conversation.
        legal_turns: the number of turns the state machine accepted before the conversation's first out-of-order turn.
        in_order: whether all turns were accepted.
        valid: whether the conversation also ended in an accepting state.

    No turns are dropped: out-of-order turns are still formatted, with their role's loss flag. Turns are sorted by
    number (nulls last), then by role and text, and are not deduplicated. A null text or role is treated as empty,
    and text is never truncated. Rows with a null conv_id form a single conversation. Empty input returns no rows,
    and extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
    keyed_df = _with_part_key(turns_df, turns_per_part)
    parts_df = keyed_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    turn_segments = F.flatten(
        F.transform(
            "turns",
            lambda turn: _build_turn_segments(turn["role"], turn["text"], template),
        )
    )
    segments = F.when(
        F.col("part") == 0,
        F.array_prepend(turn_segments, _build_segment(F.lit(template.begin))),
    ).otherwise(turn_segments)
    return parts_df.join(_validate_conversations(keyed_df, template), "key").select(
        "key.conv_id",
        "part",
        "parts",
        segments.alias("segments"),
        "legal_turns",
        "in_order",
        "valid",
    )


def formatted_text(segments: Column) -> Column:
    """Concatenate the segments into the training text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """Return the unescaped text of all segments that contribute to the loss."""
    return unescape(formatted_text(F.filter(segments, lambda segment: segment["loss"])))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""
    role_marker, text_marker, _ = template.other_role
    opening_regex = _build_alternation_regex(
        [role_marker, *(style.opening for style in template.styles.values())]
    )
    marker_regex = _build_alternation_regex(template.markers)
    turn_regex = f"(?s)(?:{opening_regex})(?:(.*?){re.escape(text_marker)})?(.*?)(?:{marker_regex})"

    def parse_turn(turn: Column) -> Column:
        role_name, text = (
            unescape(F.regexp_extract(turn, turn_regex, group)) for group in (1, 2)
        )
        role_cases = (
            F.when(turn.startswith(style.opening), role)
            for role, style in template.styles.items()
        )
        return F.struct(
            F.coalesce(*role_cases, role_name).alias("role"), text.alias("text")
        )

    return F.transform(
        F.filter(
            F.split(formatted, f"(?={opening_regex})"),
            lambda turn: turn != template.begin,
        ),
        parse_turn,
    )


def summarize_formatted(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums from the output of `format_conversations`, for reconciliation with the source.

    Returns, per conv_id: `n_turns`, `turns_sha256` (over each turn's role and text, each followed by a newline),
    `loss_chars` and `loss_sha256` (over the text that contributes to the loss), `formatted_chars`, and the
    validation results.

    Single-part conversations are hashed before the shuffle. SHA-256 cannot be combined from per-part hashes, so,
    unlike formatting, this function collects the text of each multi-part conversation in a single task.
    """
    segments = F.col("segments")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    is_single_part = F.col("parts") == 1

    def hash_if_single_part(col_name: str) -> Column:
        return F.when(is_single_part, F.sha2(col_name, 256)).otherwise(F.col(col_name))

    def hash_conversation(col_name: str) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(
                F.struct("part", hash_if_single_part(col_name).alias("text"))
            )
        )
        return F.when(is_single_part, sorted_parts[0]["text"]).otherwise(
            F.sha2(F.array_join(sorted_parts["text"], ""), 256)
        )

    return (
        formatted_df.withColumns(
            {
                "turns": parse_turns(formatted_text(segments), template),
                "loss": loss_text(segments),
            }
        )
        .withColumn("lines", F.array_join(lines, ""))
        .groupBy("conv_id", "parts")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            hash_conversation("lines").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            hash_conversation("loss").alias("loss_sha256"),
            F.sum(F.length(formatted_text(segments))).alias("formatted_chars"),
            *(
                F.min(col_name).alias(col_name)
                for col_name in ("legal_turns", "in_order", "valid")
            ),
        )
        .drop("parts")
    )


def _build_alternation_regex(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _build_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Build the opening marker, text and closing marker segments for one turn."""

    def render_turn(opening: Column, style: RoleFormat) -> Column:
        closing_segment = _build_segment(F.lit(style.closing), style.loss_on_closing)
        return F.array(
            _build_segment(opening),
            _build_segment(escape(text, template), style.loss),
            closing_segment,
        )

    role_marker, text_marker, closing_marker = template.other_role
    fallback_opening = F.concat(
        F.lit(role_marker), escape(role, template), F.lit(text_marker)
    )
    role_cases = (
        F.when(role == name, render_turn(F.lit(style.opening), style))
        for name, style in template.styles.items()
    )
    return F.coalesce(
        *role_cases,
        render_turn(fallback_opening, RoleFormat(role_marker, closing_marker)),
    )


def _with_part_key(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `key` column that identifies each turn's part and sorts in conversation order."""
    is_unnumbered = F.isnull("turn").alias("unnumbered")
    turn_bucket = F.floor(F.col("turn") / turns_per_part).alias("span")
    keyed_df = turns_df.select(
        F.struct(
            "conv_id", is_unnumbered, turn_bucket, F.lit(0).cast("long").alias("piece")
        ).alias("key"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hot_keys_df = (
        keyed_df.groupBy("key").count().filter(F.col("count") > turns_per_part)
    )
    if hot_keys_df.isEmpty():
        return keyed_df
    flagged_df = salted_join(keyed_df, save(hot_keys_df), ["key"], spread_by="text")
    chunked_df = assign_sorted_chunks(
        flagged_df.filter(F.col("count").isNotNull()).drop("count"),
        "key",
        "piece",
        turns_per_part,
    )
    rekeyed_df = chunked_df.withColumn(
        "key", F.col("key").withField("piece", F.col("piece"))
    ).drop("piece")
    return (
        flagged_df.filter(F.col("count").isNull())
        .drop("count")
        .unionByName(save(rekeyed_df))
    )


def _validate_conversations(keyed_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the part index and conversation-level validation results for each part `key`. Does not read `text`."""
    state_ids = {state: index for index, state in enumerate(template.transitions)}
    transition_table = F.array(
        *(
            F.create_map(
                *(
                    F.lit(value)
                    for role, state in next_states.items()
                    for value in (role, state_ids[state])
                )
            ).cast("map<string,int>")
            for next_states in template.transitions.values()
        )
    )

    def build_result(state: Column, legal_turns: Column) -> Column:
        return F.struct(state.alias("state"), legal_turns.cast("long").alias("legal"))

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_state = F.coalesce(
            F.try_element_at(F.get(transition_table, acc["state"]), turn["role"]),
            F.lit(_REJECTED_STATE),
        )
        return build_result(
            next_state, acc["legal"] + (next_state != _REJECTED_STATE).cast("long")
        )

    def apply_part(acc: Column, part: Column) -> Column:
        part_result = F.get(part["runs"], acc["state"])
        return F.when(part_result.isNull(), acc).otherwise(
            build_result(part_result["state"], acc["legal"] + part_result["legal"])
        )

    start_states = F.lit(list(state_ids.values()))
    results_by_state = F.transform(
        start_states,
        lambda state: F.aggregate("turns", build_result(state, F.lit(0)), apply_turn),
    )
    final_state = F.col("run.state")
    return (
        keyed_df.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("turns"))
        .groupBy("key.conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("key", results_by_state.alias("runs")))
            ).alias("parts")
        )
        .withColumn(
            "run", F.aggregate("parts", build_result(F.lit(0), F.lit(0)), apply_part)
        )
        .select(
            F.posexplode("parts.key").alias("part", "key"),
            F.size("parts").alias("parts"),
            F.col("run.legal").alias("legal_turns"),
            (final_state != _REJECTED_STATE).alias("in_order"),
            final_state.isin([state_ids[state] for state in template.accepting]).alias(
                "valid"
            ),
        )
    )
