"""Chat formatting: conversations as one training text with a loss mask.

A small state machine over the roles checks the order of turns. A declarative
template says how each turn is opened and closed and which roles are learned.
Control strings that occur inside a text are escaped, so a message can neither
end its own turn nor open another, and the text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (state, role) -> state. Roles or orders without an entry lead to "invalid" for good.
TURN_ORDER = {
    ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
    ("asked", "assistant"): "answered", ("answered", "user"): "asked",
}


@dataclass(frozen=True)
class Template:
    """Markers around a turn (open role middle text close) and what is learned.

    ``reserved`` lists further strings with a meaning to a tokenizer; they are
    escaped like the markers. Every control string has two characters or more.
    """

    open: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    order: dict[tuple[str, str], str] = field(default_factory=lambda: dict(TURN_ORDER))

    def controls(self) -> str:
        """A pattern of every control string: its first character, then the rest."""
        strings = sorted({self.open, self.middle, self.close, *self.reserved}, key=len, reverse=True)
        return "|".join(f"(?<={re.escape(s[0])})(?={re.escape(s[1:])})" for s in strings)


def escape(text: Column, template: Template) -> Column:
    r"""Double each backslash, then put one after the first character of each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), template.controls(), r"\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _final_state(roles: Column, template: Template) -> Column:
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.order.items() for x in (f"{state}\n{role}", to)])
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit("\n"), role)), F.lit("invalid")))


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format rows of (conv_id, turn, role, text), one conversation to a row.

    Returns conv_id, ``formatted`` (the text to train on), ``segments`` (that text
    in pieces, each with ``loss``: whether it is learned), ``state`` (where the
    state machine ended) and ``valid`` (the turns are in order and end with an
    answer). Conversations out of order are formatted as well and marked.

    Turns are ordered by turn, then role and text, so ties have one result;
    repeated rows are repeated turns. Null roles and texts are empty. Rows without
    a conv_id form one conversation. Other columns are ignored.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss") if isinstance(loss, bool) else loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.open), escape(t["role"], template), F.lit(template.middle)), False),
        piece(escape(t["text"], template), t["role"].isin(*template.learned_roles)),
        piece(F.lit(template.close), False))))
    state = _final_state(F.transform("turns", lambda t: t["role"]), template)
    return (turns.select("conv_id", segments.alias("segments"), state.alias("state"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments", "state", (F.col("state") == "answered").alias("valid")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    quoted = lambda s: re.escape(s)
    turns = F.split(formatted, quoted(template.open), -1)
    turns = F.slice(turns, F.lit(2), F.size(turns))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.get(F.split(t, quoted(template.middle), 2), F.lit(0))).alias("role"),
        unescape(F.get(F.split(F.get(F.split(t, quoted(template.middle), 2), F.lit(1)), quoted(template.close), 2),
                       F.lit(0))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
