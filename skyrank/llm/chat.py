"""Chat records of any known layout as turns, and turns as training text.

A record's nested field paths are hashed to a fingerprint, which selects the
declarative mapping that turns the record into (role, text) pairs.  Fields that
no mapping uses do not count.  The template marks the turns; strings in a text
that would read as marks are escaped, and unescaping gives the text back.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Marks of this template and of other common ones: none may appear in a text unescaped.
CONTROL = (TURN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
_FIRST = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
#: Names of the same role in other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``turns`` pairs a role with a text; either is a path when it starts with
    ``$``.  Several paths joined by ``+`` give one text, set apart by an empty
    line.  With ``each``, the pairs are read from every element of that list.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""

    def paths(self) -> list[str]:
        parts = [p for turn in self.turns for side in turn for p in side.split("+")]
        return sorted(self.each + p[1:] if self.each else p for p in parts if p[0] == "$")


MAPPINGS = (
    Mapping((("$.role", "$.text"),)),
    Mapping((("$.role", "$.content"),)),
    Mapping((("$.role", "$.content"),), each="$.messages[0]"),
    Mapping((("$.from", "$.value"),), each="$.conversations[0]"),
    Mapping((("user", "$.prompt"), ("assistant", "$.response"))),
    Mapping((("user", "$.prompt"), ("assistant", "$.completion"))),
    Mapping((("user", "$.instruction"), ("assistant", "$.output"))),
    Mapping((("user", "$.instruction+$.input"), ("assistant", "$.output"))),
    Mapping((("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response"))),
)


def fingerprint(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Hash of those nested field paths of a variant that the mappings know.

    A field that holds null is there; one that is missing is not.
    """
    known = sorted({p for m in mappings for p in m.paths()})
    there = [F.when(F.variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in known]
    return F.sha2(F.concat_ws("\n", *there), 256)


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = F.coalesce(role, F.lit(""))
    return F.struct(
        F.coalesce(names[role], role).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )


def turns_of(record: Column, mapping: Mapping) -> Column:
    """The turns of a variant with the mapping's layout."""
    if mapping.each:
        (role, text), = mapping.turns
        role, text = role[2:], text[2:]
        items = F.variant_get(
            record, mapping.each.removesuffix("[0]"), f"array<struct<`{role}`:string,`{text}`:string>>"
        )
        return F.transform(items, lambda item: _turn(item[role], item[text]))
    read = lambda path: F.variant_get(record, path, "string")
    text_at = lambda side: F.concat_ws("\n\n", *[
        F.when(read(p) != "", read(p)) for p in side.split("+")
    ]) if "+" in side else read(side)
    return F.array(*[
        _turn(read(role) if role[0] == "$" else F.lit(role), text_at(text))
        for role, text in mapping.turns
    ])


def canonical_turns(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Array of (role, text) of a variant record; null if its layout is unknown.

    Null roles and texts become empty.  A record with none of the known fields
    has no turns.
    """
    found = fingerprint(record, mappings)
    expected = lambda paths: F.lit(hashlib.sha256("\n".join(paths).encode()).hexdigest())
    none = F.array().cast("array<struct<role:string,text:string>>")
    return F.coalesce(
        *[F.when(found == expected(m.paths()), turns_of(record, m)) for m in mappings],
        F.when(found == expected([]), none),
    )


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([{_FIRST}])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_FIRST}])\\(\\*)({_REST})", "$1$2$3")


def format_chats(
    records: DataFrame, conversation: str = "conv_id", order: str | None = "turn"
) -> DataFrame:
    """``conversation``, ``segments`` and ``formatted`` for every conversation in ``records``.

    A row may hold a whole conversation or one turn of it; rows of one
    conversation are put in order by ``order``, nulls first, ties by role and
    text.  Rows without a conversation id form one conversation together.

    The texts of ``segments`` concatenate to ``formatted``; ``loss`` marks
    those to train on, the assistant's texts.  Both are null if a row of the
    conversation has an unknown layout.
    """
    record = F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in records.columns]))
    place = F.col(order) if order else F.lit(None).cast("long")
    rows = records.select(
        F.col(conversation), F.struct(place.alias("at"), canonical_turns(record).alias("turns")).alias("row")
    )
    gathered = rows.groupBy(conversation).agg(
        F.sort_array(F.collect_list("row")).alias("rows"),
        F.bool_or(F.col("row.turns").isNull()).alias("unknown"),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = F.transform(
        F.flatten(F.col("rows.turns")),
        lambda turn: F.array(
            segment(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY)), F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        ),
    )
    segments = F.when(~F.col("unknown"), F.flatten(marked))
    return gathered.select(conversation, segments.alias("segments")).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def parse_chat(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, re.escape(TURN))
    turns = F.slice(parts, F.lit(2), F.size(parts) - 1)
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring_index(turn, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, BODY, -1), END, 1)).alias("text"),
    ))


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations stored by turn and summarise what reads back from the result."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", "text"))
    turns = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        chats.withColumn("turns", parse_chat(F.col("formatted")))
        .withColumn("trained", F.array_join(trained, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.char_length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
