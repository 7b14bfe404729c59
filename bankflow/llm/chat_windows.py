"""Split conversations into training windows of whole turns within a token budget, using only built-in functions.

Prefix sums of token counts give each turn an offset, and offsets are bucketed into fixed-width cells. The turns that
start in a cell are the new turns of one window. Each window begins with the conversation's system turn and repeats as
much recent history as fits. Loss is computed on new assistant turns only, so each response is a target exactly once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from bankflow.llm.chat_template import (
    format_turn,
    extract_targets,
    parse_turns,
    target_spans,
    written,
)
from bankflow.llm.columns import empty_if_null, word_count

# A turn's opening and closing markers count as one token each.
MARKER_TOKENS = 2
# Pre-aggregate in segments of this many turn indices to spread a very large conversation across tasks.
SEGMENT_TURNS = 128
_MAX_TURN_INDEX = 2**63 - 1


def _with_token_counts(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    turn_index = coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX))
    return turns_df.select(
        struct("conv_id").alias("conversation"),
        floor(turn_index / SEGMENT_TURNS).alias("segment"),
        turn_index.alias("turn"),
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
        (count_tokens(empty_if_null("text")).cast("long") + MARKER_TOKENS).alias(
            "tokens"
        ),
    )


def _compute_segment_offsets(turns_df: DataFrame) -> DataFrame:
    """Compute each segment's turn and token offsets, and its conversation's token total and leading ``system`` turn."""
    system = when(col("role") == "system", struct("text", "tokens")).alias("system")
    segments_df = (
        turns_df.select(
            "conversation",
            "segment",
            "tokens",
            struct("turn", "role", system).alias("opening"),
        )
        .groupBy("conversation", "segment")
        .agg(
            count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.min("opening").alias("opening"),
        )
    )
    conversation_window = Window.partitionBy("conversation")
    preceding_window = conversation_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return segments_df.select(
        "conversation",
        "segment",
        zeroifnull(F.sum("turns").over(preceding_window)).alias("turns_before"),
        zeroifnull(F.sum("tokens").over(preceding_window)).alias("tokens_before"),
        F.sum("tokens").over(conversation_window).alias("all_tokens"),
        F.first("opening.system")
        .over(conversation_window.orderBy("segment"))
        .alias("system"),
    )


def _with_turn_offsets(turns_df: DataFrame, budget: int) -> DataFrame:
    """Add each turn's zero-based index (``place``) and its ``start`` and ``end`` token offsets.

    Offsets exclude the leading system turn. ``room`` is the token budget remaining after that turn.
    """
    segment_window = Window.partitionBy("conversation", "segment").orderBy(
        "turn", "role", "text"
    )
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    system_tokens = zeroifnull("system.tokens")
    return (
        turns_df.join(_compute_segment_offsets(turns_df), ["conversation", "segment"])
        .withColumns(
            {
                "place": col("turns_before") + row_number().over(segment_window) - 1,
                "end": col("tokens_before")
                + F.sum("tokens").over(running_window)
                - system_tokens,
                "room": budget - system_tokens,
                "is_cut": col("all_tokens") > budget,
            }
        )
        .withColumn("start", greatest(col("end") - col("tokens"), lit(0)))
    )


def _bucket_turns(turns_df: DataFrame, history: Column) -> DataFrame:
    """Return one row per cell with its new turns and recent history. The budget bounds the number of turns per row."""
    stride = greatest(col("room") - history, lit(1))
    first_cell = when(col("end") <= col("room"), 0).otherwise(
        floor(col("start") / stride)
    )
    last_cell = when(col("is_cut"), floor((col("start") + history) / stride)).otherwise(
        0
    )
    markup = format_turn(col("role"), col("text")).alias("markup")
    turn = struct(
        "place",
        "start",
        "end",
        (col("cell") == first_cell).alias("is_new"),
        "role",
        markup,
    )
    return (
        turns_df.withColumn("cell", explode(sequence(first_cell, last_cell)))
        .groupBy("conversation", "cell", "system", "room")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _compute_window_spans(cells_df: DataFrame) -> DataFrame:
    """Return one row per window with its ``new`` turns. A cell's last turn gets its own window if it overflows."""
    new_turns = col("own")
    first = get(new_turns, 0)
    last = try_element_at(new_turns, lit(-1))
    overflows = (last.end - first.start > col("room")) & (last.start > first.start)
    split_spans = array(F.slice(new_turns, 1, size(new_turns) - 1), array(last))
    spans = when(overflows, split_spans).when(size(new_turns) > 0, array(new_turns))
    return cells_df.withColumn(
        "own", F.filter("turns", lambda turn: turn.is_new)
    ).withColumn("new", explode(spans))


def _render_windows(spans_df: DataFrame, history: Column) -> DataFrame:
    first = col("new")[0]
    last = element_at("new", -1)
    min_start = greatest(first.start - history, last.end - col("room"))
    recent = F.filter(
        "turns",
        lambda turn: (turn.place < first.place)
        & (turn.start >= min_start)
        & (turn.end > 0),
    )
    system = when(
        col("system").isNotNull() & (first.place > 0),
        format_turn(lit("system"), col("system.text")),
    )
    repeated_turns = concat(array_compact(array(system)), col("recent.markup"))
    window_turns = concat(
        transform(
            repeated_turns, lambda markup: markup.withField("is_target", lit(False))
        ),
        transform(
            "new",
            lambda turn: turn.markup.withField("is_target", turn.role == "assistant"),
        ),
    )
    start = coalesce(get("recent", 0).start, first.start)
    return (
        spans_df.withColumn("recent", recent)
        .withColumn("shown", window_turns)
        .select(
            "conversation.conv_id",
            first.place.alias("first_place"),
            (size("shown") - size("new")).alias("n_repeated"),
            size("new").alias("n_new"),
            (zeroifnull("system.tokens") + last.end - start).alias("n_tokens"),
            written(col("shown")).alias("text"),
            target_spans(col("shown")).alias("loss_spans"),
        )
    )


def build_chat_windows(
    turns_df: DataFrame,
    budget: int = 512,
    history: int = 128,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of at most ``budget`` tokens.

    Each window has ``conv_id``, ``text``, ``loss_spans`` and ``n_tokens``. It starts with ``n_repeated`` turns from
    earlier windows: the conversation's leading system turn, if any, and recent turns limited to ``history`` tokens and
    half the remaining budget. These are followed by ``n_new`` turns, starting at conversation index ``first_place``.

    Turns are never truncated: one that does not fit alongside the system turn gets a window that exceeds the budget.
    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Ties on turn number are broken by role and text, and duplicate rows are kept as separate turns. Other
    columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    max_history = least(lit(history), greatest(floor(col("room") / 2), lit(0)))
    return _render_windows(
        _compute_window_spans(
            _bucket_turns(
                _with_turn_offsets(_with_token_counts(turns_df, count_tokens), budget),
                max_history,
            )
        ),
        max_history,
    )


def summarize_round_trip(windows_df: DataFrame) -> DataFrame:
    """Parse the rendered windows and summarize each conversation, to verify that nothing was dropped or duplicated.

    ``turns_sha256`` hashes the role and text of its ``n_turns`` turns, each followed by a line feed. ``loss_sha256``
    hashes the ``loss_chars`` code points in its loss masks. SHA-256 does not support partial aggregation, so this
    audit, unlike the formatting, collects a whole conversation into one row.
    """
    new_turns = F.slice(parse_turns(col("text")), col("n_repeated") + 1, length("text"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    targets = extract_targets(col("text"), col("loss_spans"))
    part = struct(
        "first_place",
        array_join(lines, "").alias("lines"),
        array_join(targets, "").alias("loss"),
    )
    conversations_df = (
        windows_df.withColumn("turns", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            sort_array(collect_list(part)).alias("parts"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
