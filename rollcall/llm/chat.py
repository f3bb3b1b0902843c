"""Render conversations as training text that is guaranteed to parse back into the same turns.

The grammar is ``(opening role separator text closing)*``; opening and closing markers may not
appear anywhere else. Each turn is rendered, parsed and compared with its source. If the round trip
fails, it is retried at a higher escape level, so safe text is left unchanged and no text can inject
a turn. Only built-in column expressions are used.
"""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    expr,
    inline,
    instr,
    left,
    lit,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from rollcall.llm.corpus import extract_substrings, text_or_empty

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the escape character."""

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if len(self.escape) != 1 or self.escape in "".join(markers):
            raise ValueError("the escape must be one character that no marker holds")
        if any(first in second for first, second in permutations(markers, 2)):
            raise ValueError("no marker may be empty or lie within another")

    @property
    def escapes(self) -> dict[str, str]:
        """Escape sequences for the escape character, each marker and each marker character.

        Each sequence is the escape character plus a letter or digit not used in any marker.
        """
        markers = [self.escape, self.opening, self.closing, self.separator]
        reserved = dict.fromkeys([*markers, *"".join(markers)])
        codes = (
            code
            for code in string.digits + string.ascii_letters
            if code not in reserved
        )
        return {text: self.escape + next(codes) for text in reserved}

    @property
    def escape_levels(self) -> list[list[str]]:
        """Strings to escape at each level: none, the turn markers, then all marker characters."""
        characters = dict.fromkeys(
            self.escape + self.opening + self.closing + self.separator
        )
        return [[], [self.escape, self.opening, self.closing], list(characters)]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Iterable[str] = ("assistant",),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans, n_escaped``.

    ``loss_spans`` is the loss mask: the zero-based ``start`` and ``length``, in code points, of
    each text from the ``trained_roles``. ``n_escaped`` counts the turns that needed escaping.
    Conversations are split into parts every ``turns_per_part`` turn numbers, so a very long one
    does not have to fit in a single task. Pass None to keep each conversation whole in part 0.

    Null roles and texts become empty strings. Every row is a turn, including duplicates. Turns with
    a null number sort first, in part 0, and ties are broken by role and then by rendered text. Rows
    with a null ``conv_id`` form one conversation. Text is never truncated, and empty input produces
    no rows. Other columns are ignored.
    """
    part = expr(f"coalesce(turn div {turns_per_part}, 0)" if turns_per_part else "0L")
    escaped_turn = _escape_minimally(
        text_or_empty("role"), text_or_empty("text"), template
    )
    escaped_df = turns_df.select(
        "conv_id",
        part.alias("part"),
        "turn",
        col("role").isin(*trained_roles).alias("trained"),
        inline(array(escaped_turn)),
    )
    rendered = _render_turn(col("role"), col("text"), template)
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    end = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("text").cast("bigint")
    start = col("end") - len(template.closing) - length
    span = when(col("trained"), struct(start.alias("start"), length.alias("length")))
    sorted_turns = sort_array(collect_list(struct("end", rendered.alias("rendered"))))
    return (
        escaped_df.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["rendered"], "").alias("formatted"),
            sort_array(collect_list(span)).alias("loss_spans"),
            count_if("escaped").alias("n_escaped"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse text into unescaped ``role, text`` structs, with null for each malformed segment."""

    def parse_turn(segment: Column) -> Column:
        body = substr(segment, lit(len(template.opening) + 1))
        sep_pos = instr(body, template.separator)
        role = unescape(left(body, sep_pos - 1), template)
        text = unescape(substr(body, sep_pos + len(template.separator)), template)
        return when(
            segment.startswith(template.opening)
            & (sep_pos > 0)
            & ~body.contains(template.opening),
            struct(role.alias("role"), text.alias("text")),
        )

    segments = split(formatted, re.escape(template.closing))
    turns = transform(F.slice(segments, 1, size(segments) - 1), parse_turn)
    return when(element_at(segments, -1) == "", turns).otherwise(
        array_append(turns, None)
    )


def extract_loss_span_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span, in time linear in the full text length."""
    return transform(
        extract_substrings(formatted, loss_spans), lambda text: unescape(text, template)
    )


def unescape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Undo all escape levels. The escape character is restored last to avoid double unescaping."""
    unescaped = text
    for reserved, escape_sequence in reversed(template.escapes.items()):
        unescaped = replace(unescaped, lit(escape_sequence), lit(reserved))
    return when(text.contains(template.escape), unescaped).otherwise(text)


def _escape_text(
    text: Column, reserved_strings: list[str], template: ChatTemplate
) -> Column:
    for reserved in reserved_strings:
        text = replace(text, lit(reserved), lit(template.escapes[reserved]))
    return text


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    opening = lit(template.opening)
    separator = lit(template.separator)
    return concat(opening, role, separator, text, lit(template.closing))


def _escape_minimally(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Escape the role and text at the lowest level that round-trips through the parser."""
    candidates = []
    for level in template.escape_levels:
        escaped = [_escape_text(field, level, template) for field in (role, text)]
        parsed = parse_turns(_render_turn(*escaped, template), template)
        fields = escaped[0].alias("role"), escaped[1].alias("text")
        candidate = struct(*fields, lit(bool(level)).alias("escaped"))
        candidates.append(when(parsed == array(struct(role, text)), candidate))
    return coalesce(
        *candidates, raise_error("the template's markers run into one another")
    )
