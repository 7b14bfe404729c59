"""Column expressions that render chat turns as a single text with a loss mask, and parse them back.

A turn is rendered as ``<turn role="user">text</turn>`` followed by a line feed. Content that could be mistaken for a
marker is escaped with ``&lt;``. An ampersand is escaped only where it could be mistaken for the start of an escape
sequence, so ordinary prose and code are unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

TURN_OPEN = '<turn role="'
ROLE_CLOSE = '">'
TURN_CLOSE = "</turn>\n"
# Escape sequences and their characters, in the order they are unescaped.
_ESCAPES = {"&lt;": "<", "&quot;": '"', "&amp;": "&"}


def _escape(text: Column) -> Column:
    return regexp_replace(
        regexp_replace(text, "&(?=lt;|quot;|amp;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def _unescape(text: Column) -> Column:
    for escape, character in _ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text


def format_turn(role: Column, text: Column) -> Column:
    """Format a turn as a struct of its ``opening`` marker and escaped ``body``."""
    escaped_role = replace(_escape(role), lit('"'), lit("&quot;"))
    opening = concat(lit(TURN_OPEN), escaped_role, lit(ROLE_CLOSE))
    return struct(opening.alias("opening"), _escape(text).alias("body"))


def written(turns: Column) -> Column:
    """Render an array of formatted turns as a single string."""
    return array_join(
        transform(turns, lambda turn: concat(turn.opening, turn.body, lit(TURN_CLOSE))),
        "",
    )


def target_spans(turns: Column) -> Column:
    """Return the span of each ``is_target`` turn's body in the output of ``written``.

    Offsets are zero-based code points, with an exclusive end.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.opening)
        end = start + length(turn.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.is_target, with_span).otherwise(acc.spans)
        return struct((end + len(TURN_CLOSE)).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_end = instr(turn, ROLE_CLOSE)
        role = substring(turn, len(TURN_OPEN) + 1, role_end - len(TURN_OPEN) - 1)
        body = substr(turn, role_end + len(ROLE_CLOSE))
        return struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return transform(array_remove(split(text, TURN_CLOSE), ""), parse_turn)


def extract_targets(text: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span in a loss mask."""
    return transform(
        spans,
        lambda span: _unescape(substring(text, span.start + 1, span.end - span.start)),
    )
