"""Format conversations for fine-tuning, with a loss mask, and parse them back into turns.

Uses only built-in Spark functions. Each conversation must fit in a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings are control tokens. To prevent injection, they are
    escaped in roles and text with a backslash after the first character: ``</s>`` becomes
    ``<\\/s>``. Tokens that already look escaped get another backslash, so escaping is reversible.
    All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "[SEP]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        forbidden = {"\\", *self.openers}
        if any(
            len(token) < 2 or token[0] == "\\" or forbidden & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs an opening character that occurs inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def openers(self) -> list[str]:
        return sorted({token[:1] for token in self.controls})

    def escape(self, text: Column) -> Column:
        """The text without control strings."""
        openers = "".join(rf"\x{{{ord(char):x}}}" for char in self.openers)
        lookarounds = "|".join(
            rf"(?<=\Q{token[0]}\E)(?=\\*+\Q{token[1:]}\E)" for token in self.controls
        )
        return F.regexp_replace(text, f"[{openers}](?:{lookarounds})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by :meth:`escape`."""
        lookarounds = "|".join(
            rf"(?<=\Q{token[0]}\E\\)(?=\\*+\Q{token[1:]}\E)" for token in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{lookarounds})", "")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.role_end, 1)
            role = F.substr(header, F.lit(len(self.turn_start) + 1))
            text = F.substr(turn, F.length(header) + len(self.role_end) + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches_per_tree: int = 1,
) -> DataFrame:
    """Format the best branches of each reply tree, one conversation per branch.

    Returns ``conv_id``, ``branch``, the ``formatted`` text, and ``loss_spans``: the zero-based
    ``start`` and the ``length``, in code points, of each message from the trained role. An empty
    message has a zero-length span. See :func:`~tillworks.llm.reply_trees.select_best_branches` for
    how branches are selected and how nulls, ties and duplicates are handled.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = select_best_branches(messages, branches_per_tree).withColumns(
        {"head": header, "text": template.escape(F.col("text"))}
    )
    rendered_turn = F.concat("head", "text", F.lit(template.turn_end))
    branch_window = Window.partitionBy("conv_id", "branch").orderBy("depth")
    turn_offset = F.sum(F.length(rendered_turn)).over(
        branch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = (F.zeroifnull(turn_offset) + F.length("head")).cast("int")
    span = F.struct("start", F.length("text").alias("length"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", rendered_turn.alias("written")))
    )
    return (
        turns.withColumn("start", start)
        .groupBy("conv_id", "branch")
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == template.trained_role, span))
            ).alias("loss_spans"),
        )
    )
