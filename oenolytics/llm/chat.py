"""Chat formatting: turns to training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of the turns. Every turn becomes
segments of text, each with a flag that says whether the model learns from it. Marker
strings inside texts are escaped reversibly, so the turns can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, roles that are learned from, and the allowed order of roles.

    ``follows`` maps a role to the roles that may come after it; ``start`` is the state
    before the first turn. Markers begin with ``<|``, which escaped texts never contain.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and each ``<\|`` gets one more backslash, so nothing is ambiguous."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    r"""Undo :func:`escape`: take one backslash out of each ``<\|``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role with line feeds written as backslash and n, as the first line feed ends it."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    plain = F.replace(unescape(role), F.lit("\\\\"), F.lit("\0"))
    return F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss), ``well_ordered``.

    ``turns`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns
    are ignored. Turns are sorted by ``turn`` (null first; ties by role, then text).
    Repeated rows are separate turns. A null role or text is empty, null ``conv_id`` rows
    form one conversation, and an empty table gives no rows. Conversations out of order
    are formatted too, with ``well_ordered`` false.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    moves = [(f"{state}\n{role}", role) for state, roles in template.follows.items() for role in roles]
    allowed = F.create_map(*[F.lit(x) for move in moves for x in move])
    last = F.aggregate(
        F.transform("turns", lambda t: t["role"]),
        F.lit("start"),
        lambda state, role: F.coalesce(F.try_element_at(allowed, F.concat(state, F.lit("\n"), role)), F.lit("")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(t: Column) -> Column:
        head = F.concat(F.lit(template.before_role), _escape_role(t["role"]), F.lit(template.after_role))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.after_text), F.lit(False)),
        )

    return whole.select("conv_id", F.flatten(F.transform("turns", of_turn)).alias("segments"), (last != "").alias("well_ordered"))


def formatted(segments: Column) -> Column:
    """The training text: all segments joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the segments."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, read from its markers."""
    quoted = "\\Q" + template.before_role + "\\E"
    parts = F.filter(F.split(text, quoted), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        at = F.instr(part, template.after_role)
        body = F.substring(part, at + len(template.after_role), F.length(part) - at - len(template.after_role) + 1 - len(template.after_text))
        return F.struct(_unescape_role(F.substring(part, F.lit(1), at - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and return counts and digests of what was read.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` the text the model learns from; ``formatted_chars`` counts code points.
    """
    output = format_chats(turns, template).select(
        "conv_id", "well_ordered", formatted(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    back = output.withColumn("turns", read_turns(F.col("formatted"), template))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "well_ordered",
    )
