"""Format conversations as training segments with loss flags, using a declarative template.

The template also defines a finite-state machine whose state is the previous turn's role. Invalid
turns are still formatted and are flagged in `fault`, so the caller decides how to handle them.
The output has one row per turn. To support any length, conversations are processed in chunks that
carry only their final state forward.

`format_turns` both validates and formats. When writing whole conversations, run the two steps
separately so that text is shuffled only once: `find_invalid_turns` does not read the text, and
`build_ordered_segments` needs no state.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    shiftright,
    struct,
    url_decode,
    url_encode,
    when,
)

# Turns of a conversation whose numbers differ only in this many low bits belong to the same chunk.
PIECE_BITS = 10
PLACEHOLDER = re.compile(r"(\{role\}|\{text\})")


@dataclass(frozen=True)
class Segment:
    """An output segment with optional `{role}` and `{text}` placeholders and a loss flag."""

    layout: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the allowed role transitions and how each turn is rendered.

    A conversation starts with one of `first_roles`, follows the transitions in `next_roles` and
    ends with one of `last_roles`. A turn uses its role's segments from `by_role`, falling back to
    `segments`. `control_strings` are reserved markers that must be escaped in the text.
    """

    first_roles: Collection[str]
    next_roles: Mapping[str, Collection[str]]
    last_roles: Collection[str]
    control_strings: Collection[str]
    segments: Sequence[Segment]
    by_role: Mapping[str, Sequence[Segment]] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.control_strings):
            raise ValueError("A control string needs two characters, and no backslash.")

    def _gaps(self, content: str) -> str:
        """Build a regex that matches `content` after the first character of a control string.

        Backslashes inside the control string are ignored, so escaping neither adds nor removes
        match positions, and unescaping finds exactly the same ones.
        """
        hex_markers = (
            [rf"\x{{{ord(char):x}}}" for char in marker]
            for marker in self.control_strings
        )
        patterns = [
            "(?<={}){}(?={})".format(
                first, content, "".join(rf"\\*+{char}" for char in rest)
            )
            for first, *rest in hex_markers
        ]
        return "|".join(patterns) or "(?!)"

    def escape(self, text: Column) -> Column:
        """Escape each control string by inserting a backslash after its first character."""
        return regexp_replace(text, self._gaps(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the exact original text."""
        return regexp_replace(text, self._gaps(r"\\"), "")


_OPENING = Segment("<|im_start|>{role}\n")
_CLOSING = Segment("<|im_end|>\n")
CHAT_ML = ChatTemplate(
    first_roles=("system", "user"),
    next_roles={"system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last_roles=("assistant",),
    control_strings=("<|im_start|>", "<|im_end|>"),
    segments=(_OPENING, Segment("{text}"), _CLOSING),
    by_role={"assistant": (_OPENING, Segment("{text}", loss=True), _CLOSING)},
)


def _normalize_turns(turns: DataFrame, *string_columns: str) -> DataFrame:
    filled_columns = (coalesce(name, lit("")).alias(name) for name in string_columns)
    return turns.select("conv_id", col("turn").cast("bigint"), *filled_columns)


def _with_turn_context(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's `position`, its previous turn (`before`, null for the first) and `is_last`.

    Turns with the same number and role are ordered by the `tiebreakers` columns.
    """
    chunk_key = struct("conv_id", shiftright("turn", PIECE_BITS).alias("number"))
    turns = turns.withColumns({"piece": chunk_key, "step": struct("turn", "role")})
    conversation_window = Window.partitionBy("piece.conv_id").orderBy(
        asc_nulls_last("piece.number")
    )
    chunks = (
        turns.groupBy("piece")
        .agg(F.max("step").alias("exit"), count("*").alias("turns"))
        .select(
            "piece",
            lag("exit").over(conversation_window).alias("entry"),
            (F.sum("turns").over(conversation_window) - col("turns")).alias(
                "turns_before"
            ),
            lead("turns").over(conversation_window).isNull().alias("is_last_piece"),
        )
    )
    chunk_window = Window.partitionBy("piece").orderBy("turn", "role", *tiebreakers)
    return turns.join(chunks, "piece").withColumns(
        {
            "position": col("turns_before") + row_number().over(chunk_window),
            "before": coalesce(lag("step").over(chunk_window), "entry"),
            "is_last": col("is_last_piece") & lead("step").over(chunk_window).isNull(),
        }
    )


def _build_error_column(template: ChatTemplate) -> Column:
    role = col("role")
    previous_role = col("before.role")
    is_allowed = when(previous_role.isNull(), role.isin(*template.first_roles))
    for from_role, to_roles in template.next_roles.items():
        is_allowed = is_allowed.when(previous_role == from_role, role.isin(*to_roles))
    return (
        when(isnull("turn"), "unnumbered")
        .when(col("turn") == col("before.turn"), "repeated_number")
        .when(~is_allowed.otherwise(False), "unexpected_role")
        .when(col("is_last") & ~role.isin(*template.last_roles), "unfinished")
    )


def _build_segments_column(template: ChatTemplate) -> Column:
    substitutions = {
        "{role}": url_encode("role"),
        "{text}": template.escape(col("text")),
    }

    def format_segment(segment):
        parts = (
            substitutions.get(part, lit(part))
            for part in PLACEHOLDER.split(segment.layout)
        )
        return struct(concat(*parts).alias("text"), lit(segment.loss).alias("loss"))

    segments_expr = array(*map(format_segment, template.segments))
    for role, segments in template.by_role.items():
        segments_expr = when(
            col("role") == role, array(*map(format_segment, segments))
        ).otherwise(segments_expr)
    return segments_expr


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Compute `position`, `segments` and `fault` per row of `conv_id`, `turn`, `role` and `text`.

    Positions start at 1, ordered by the integer `turn` (nulls last), then by role and text.
    Segments are structs of `text` and `loss`. `fault` is null for a valid turn, otherwise the first
    applicable error of `unnumbered`, `repeated_number`, `unexpected_role` and `unfinished`.

    All rows are kept, including duplicates. Null roles and texts become empty strings, and rows
    with a null `conv_id` form one conversation. Roles are URL-encoded to prevent marker injection.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _with_turn_context(_normalize_turns(turns, "role", "text"), "text").select(
        "conv_id",
        "turn",
        "role",
        "position",
        _build_segments_column(template).alias("segments"),
        _build_error_column(template).alias("fault"),
    )


def find_invalid_turns(turns: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Return the invalid rows of `format_turns`, without `segments`. Does not read `text`."""
    validated = _with_turn_context(_normalize_turns(turns, "role")).withColumn(
        "fault", _build_error_column(template)
    )
    return validated.select("conv_id", "turn", "role", "position", "fault").dropna(
        subset="fault"
    )


def build_ordered_segments(
    turns: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Return the rows of `format_turns` without `position` and `fault`, sorted for writing.

    Each conversation is placed in a single partition, in position order. It only goes through a
    sort, which can spill to disk, so its length is not limited by memory.
    """
    return (
        _normalize_turns(turns, "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        .select(
            "conv_id",
            "turn",
            "role",
            _build_segments_column(template).alias("segments"),
        )
    )


def summarize_conversation_errors(formatted_turns: DataFrame) -> DataFrame:
    """Return each conversation's `n_turns`, `n_faults`, and first `fault` with its `position`."""
    first_error = F.min(when(isnotnull("fault"), struct("position", "fault"))).alias(
        "first"
    )
    return (
        formatted_turns.groupBy("conv_id")
        .agg(count("*").alias("n_turns"), count("fault").alias("n_faults"), first_error)
        .select("conv_id", "n_turns", "n_faults", "first.*")
    )


def render_segments(segments: Column) -> Column:
    """Concatenate a turn's segments into the model's input text."""
    return array_join(segments["text"], "")


def extract_trainable_text(
    segments: Column, template: ChatTemplate = CHAT_ML
) -> Column:
    """Return the unescaped text of the segments that contribute to the loss."""
    return template.unescape(
        render_segments(F.filter(segments, lambda segment: segment.loss))
    )


def parse_chat_ml(turn: Column) -> tuple[Column, Column]:
    """Parse a turn rendered with `CHAT_ML` back into its original role and text."""
    pattern = r"(?s)\A<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    role, text = (regexp_extract(turn, pattern, group) for group in (1, 2))
    return url_decode(role), CHAT_ML.unescape(text)
