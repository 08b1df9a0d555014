"""Formatting pairs of a chosen and a rejected conversation for preference training, with built-in functions only.

The turns with which both begin are rendered once, as the prompt. What follows on each side is its completion,
with a mask of the characters that the loss is taken on: what the assistant says, and the mark that ends it.

Texts are shuffled once. A row holds a bounded range of turns, so even an endless conversation is spread over
tasks. Only for pairs of several such parts are digests of the turns compared, to find where their sides part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, any_of
from skyledger.llm.expressions import (
    common_prefix_length,
    null_to_empty,
    running_totals,
    span,
)
from skyledger.operators.joins import Lookup

SIDES = ("chosen", "rejected")
FORMATTED_COLUMNS = (
    *("prompt", "chosen", "rejected", "prompt_turns", "chosen_turns", "rejected_turns"),
    *("chosen_mask", "rejected_mask", "has_marks", "usable"),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening + role + after_role + text + closing + separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        return F.array_join(F.transform(turns, self._render_turn), "")

    def mask(self, turns: Column) -> Column:
        """The spans of the rendered turns, in characters, that a model is to learn."""

        def trained(turn: Column, rendered_end: Column) -> Column:
            end = rendered_end - len(self.separator)
            return F.when(
                turn.role == self.trained_role,
                span(end - len(self.closing) - F.length(turn.text), end),
            )

        ends = running_totals(
            F.transform(turns, lambda turn: F.length(self._render_turn(turn)))
        )
        return F.filter(F.zip_with(turns, ends, trained), F.isnotnull)

    def is_imitated(self, turns: Column) -> Column:
        """Whether a turn holds one of the marks, by which it could pass for several turns."""
        marks = [mark for mark in (self.opening, self.closing) if mark.strip()]
        return F.exists(
            turns,
            lambda turn: any_of(
                F.concat(turn.role, turn.text).contains(mark) for mark in marks
            ),
        )

    def _render_turn(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.opening),
            turn.role,
            F.lit(self.after_role),
            turn.text,
            F.lit(self.closing + self.separator),
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair two tables of ``turn``, ``role`` and ``text`` by id. Both number their turns alike, from 0 or 1.

    Returns the id and ``part``; ``prompt``, ``chosen`` and ``rejected`` with their numbers of turns; the two masks;
    ``has_marks``; and ``usable``, which is true where both sides go on with an answer of the assistant. A pair
    with turn numbers from ``turns_per_part`` up continues in further parts, whose texts are to be appended.

    A null role or text is empty, and no text is cut. Turns without number come first, turns with the same number
    are ordered by role and text, and a repeated row counts once. Rows without id are one pair. Equal sides leave
    two empty completions, and a missing side an empty prompt. No rows give no rows.
    """
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part)
    key = F.struct(F.col(id_column).alias("id"), part.alias("part")).alias("key")
    turn = F.struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    ).alias("turn")
    one, other = (
        rows.select(key, turn, F.lit(side).alias("side"))
        for rows, side in zip((chosen, rejected), SIDES)
    )
    turns = one.union(other)

    gathered = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in SIDES
    )
    parted = Lookup(
        _parts_after_divergence(turns, turns_per_part).withColumn(
            "parted_earlier", F.lit(True)
        )
    )
    parts = parted.join(turns.groupBy("key").agg(*gathered), "key").fillna(
        False, "parted_earlier"
    )
    rendered = _render_pairs(parts, template, F.col("parted_earlier"))
    return rendered.select(
        F.col("key.id").alias(id_column), "key.part", *FORMATTED_COLUMNS
    )


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate(), text_field: str = "text"
) -> DataFrame:
    """As :func:`format_preferences` for rows that hold a whole pair, which needs no shuffle.

    ``chosen`` and ``rejected`` are arrays of turns in order, each with a ``role`` and a ``text_field``. They are
    replaced by the columns in ``FORMATTED``; all others stay. A null array has no turns, and a null turn, role or
    text is empty. Every row gives one, repeated or not.
    """

    def plain(turn: Column) -> Column:
        return F.struct(
            null_to_empty(turn["role"]).alias("role"),
            null_to_empty(turn[text_field]).alias("text"),
        )

    sides = {side: F.transform(F.coalesce(side, F.array()), plain) for side in SIDES}
    return _render_pairs(pairs.withColumns(sides), template, F.lit(False))


def _render_pairs(
    pairs: DataFrame, template: ChatTemplate, parted_earlier: Column
) -> DataFrame:
    """Divide the two arrays of turns where they first differ, and put the ``FORMATTED`` columns in their place."""
    shared = F.when(parted_earlier, 0).otherwise(
        common_prefix_length(F.col("chosen"), F.col("rejected"))
    )
    rests = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    prompt = F.slice("chosen", 1, F.col("prompt_turns"))
    divided = pairs.withColumn("prompt_turns", shared).withColumns(
        {"prompt": prompt, **rests}
    )
    answered = all_of(
        F.get(side, 0).role.eqNullSafe(template.trained_role) for side in SIDES
    )
    return divided.withColumns(
        {
            **{name: template.render(F.col(name)) for name in ("prompt", *SIDES)},
            **{f"{side}_turns": F.size(side) for side in SIDES},
            **{f"{side}_mask": template.mask(F.col(side)) for side in SIDES},
            "has_marks": template.is_imitated(F.concat("prompt", *SIDES)),
            "usable": answered & ~parted_earlier,
        }
    )


def _parts_after_divergence(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """The ``key`` of each part that comes after a part with a turn that only one side has."""
    paired = turns.withColumn("pair", F.struct("key.id"))
    lengthy = Lookup(
        paired.filter(F.col("turn.turn") >= turns_per_part).select("pair").distinct()
    )
    digests = lengthy.join(paired, "pair", "left_semi").groupBy(
        "key", F.unhex(F.md5(F.to_json("turn")))
    )
    sides = digests.agg(
        (
            F.bool_or(F.col("side") == SIDES[0]) & F.bool_or(F.col("side") == SIDES[1])
        ).alias("both")
    )
    parts = sides.groupBy("key").agg(F.bool_and("both").alias("equal"))
    first_unequal = F.min(F.when(~F.col("equal"), F.col("key.part"))).over(
        Window.partitionBy("key.id")
    )
    return (
        parts.withColumn("parting", first_unequal)
        .filter(F.col("parting") < F.col("key.part"))
        .select("key")
    )
