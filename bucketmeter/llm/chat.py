"""Format conversations for training with a declarative chat template, using only built-in Spark functions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 256


@dataclass(frozen=True)
class Role:
    """A state in the turn-order state machine, entered after a turn with this role.

    Attributes:
        followed_by: The roles allowed in the next turn.
        may_start: Whether a conversation may begin with this role.
        may_end: Whether a conversation may end with this role.
        loss_on: The segments included in the training loss: any of ``header``, ``content`` and ``footer``.
    """

    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start_marker``, the role, a newline, the text, ``end_marker`` and a newline.

    To prevent turn injection, markers in the text are escaped with a backslash after their first character, and
    existing backslashes are doubled. Newlines in a role are also escaped with a backslash.
    """

    start_marker: str
    end_marker: str
    roles: Mapping[str, Role]

    def __post_init__(self) -> None:
        markers = self.start_marker, self.end_marker
        if any(len(marker) < 2 or {"\\", "\n"} & set(marker) for marker in markers):
            raise ValueError(
                "a marker has at least two characters, and no backslash or line feed"
            )
        if any(first[0] in second[1:] for first in markers for second in markers):
            raise ValueError(
                "a marker's first character must not recur in a marker, or a text could complete one"
            )

    def escape(self, text: Column) -> Column:
        """Escape markers and backslashes in the text."""
        marker_patterns = [
            f"(?={re.escape(marker)})."
            for marker in (self.start_marker, self.end_marker)
        ]
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore an escaped text or role to its original value."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's unescaped ``role`` and ``text``."""
        turn_pattern = rf"(?s){re.escape(self.start_marker)}((?:[^\\\n]++|\\.)*+)\n(.*?){re.escape(self.end_marker)}\n"
        roles, texts = (
            F.regexp_extract_all(formatted, F.lit(turn_pattern), group)
            for group in (1, 2)
        )

        def unescape_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(roles, texts, unescape_turn)


CHATML = ChatTemplate(
    start_marker="<|im_start|>",
    end_marker="<|im_end|>",
    roles={
        "system": Role(followed_by=("user",), may_start=True),
        "user": Role(followed_by=("assistant",), may_start=True),
        "assistant": Role(
            followed_by=("user", "tool"), may_end=True, loss_on=("content",)
        ),
        "tool": Role(followed_by=("assistant", "tool")),
    },
)


def format_segments(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``position``, ``segments`` (``text`` and ``loss``) and ``error``.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. A turn that fails validation is still formatted;
    its error is ``unknown role``, ``cannot start``, ``out of order`` or ``cannot end``.

    A null text or role becomes an empty string, and text is never truncated. Null turn numbers sort last, ties are
    broken by role and then text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Empty input gives empty output, and extra columns are ignored. Conversations of any length are distributed
    across tasks by partitioning them into blocks of turn numbers.
    """
    role, roles = F.col("role"), template.roles
    transitions = [
        (F.col("state") == name) & role.isin(*state.followed_by)
        for name, state in roles.items()
    ]
    error = (
        F.when(~role.isin(*roles), "unknown role")
        .when(
            F.isnull("state")
            & ~role.isin([name for name in roles if roles[name].may_start]),
            "cannot start",
        )
        .when(
            F.isnotnull("state") & ~F.array_contains(F.array(*transitions), True),
            "out of order",
        )
        .when(
            F.col("is_last")
            & ~role.isin([name for name in roles if roles[name].may_end]),
            "cannot end",
        )
    )
    escaped_role = F.replace(template.escape(role), F.lit("\n"), F.lit("\\\n"))
    segment_texts = {
        "header": F.concat(F.lit(template.start_marker), escaped_role, F.lit("\n")),
        "content": template.escape(F.col("text")),
        "footer": F.lit(f"{template.end_marker}\n"),
    }
    segments = [
        F.struct(
            text.alias("text"),
            role.isin([name for name in roles if part in roles[name].loss_on]).alias(
                "loss"
            ),
        )
        for part, text in segment_texts.items()
    ]
    return _with_turn_states(turns_df).select(
        "conv_id",
        "position",
        F.array(*segments).alias("segments"),
        error.alias("error"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Aggregate ``format_segments`` into one training example per conversation. Each must fit in a single row.

    Returns ``conv_id``, all ``segments``, the ``formatted`` text, ``is_valid`` and the first ``error``, if any.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "segments", "error"))
    ).alias("turns")
    return (
        format_segments(turns_df, template)
        .groupBy("conv_id")
        .agg(sorted_turns)
        .selectExpr(
            "conv_id",
            "flatten(turns.segments) AS segments",
            "get(array_compact(turns.error), 0) AS error",
        )
        .withColumns(
            {
                "formatted": F.array_join("segments.text", ""),
                "is_valid": F.isnull("error"),
            }
        )
    )


def _with_turn_states(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, incoming ``state`` (the previous turn's role) and ``is_last`` flag."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    normalized_df = turns_df.select(
        F.struct(
            "conv_id",
            F.call_function("div", turn_number, F.lit(TURNS_PER_BLOCK)).alias("number"),
        ).alias("block"),
        turn_number.alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    blocks_df = normalized_df.groupBy("block").agg(
        F.count("*").alias("turns"), F.max(F.struct("turn", "role")).alias("last")
    )
    blocks_df = blocks_df.select(
        "block",
        F.lag("last.role").over(conversation_window).alias("entry_state"),
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.lead("turns").over(conversation_window).isNull().alias("is_last_block"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return normalized_df.join(blocks_df.hint("merge"), "block").select(
        "block.conv_id",
        "role",
        "text",
        (F.col("turns_before") + F.row_number().over(block_window) - 1).alias(
            "position"
        ),
        F.coalesce(F.lag("role").over(block_window), "entry_state").alias("state"),
        (F.col("is_last_block") & F.lead("role").over(block_window).isNull()).alias(
            "is_last"
        ),
    )
