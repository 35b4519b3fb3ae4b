"""Format conversations as chat-template training windows using only built-in Spark functions.

Prefix sums of token counts split each conversation into windows of whole turns that fit a token
budget. Each later window repeats the system turn and some recent history. The loss mask covers an
assistant message only in the first window that contains it, so nothing is trained on twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tonemill.runtime import broadcast_if_small, materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\\n]*)\\n(.*?){re.escape(TURN_END)}"
_MARKER_TOKENS = 5


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per four bytes, which approximates common tokenizers on prose."""
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class ChatSettings:
    """Token budget per window and limits on the history repeated from earlier turns.

    No row holds over ``segment_turns`` new turns, so a window also ends at each multiple of it.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 256
    count_tokens: Callable[[Column], Column] = estimated_tokens


def escape(text: Column | str) -> Column:
    r"""Escape ``<|`` as ``<\|``, adding one more backslash if it is already escaped."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def build_chat_windows(
    turns: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one row per window, with these columns:

    - ``conv_id``, and ``first_turn``: the number of turns before the window's new ones;
    - ``text``: the formatted turns, of which the first ``n_repeated`` are context;
    - ``loss_spans``: start and length, in code points, of each new assistant message;
    - ``n_tokens``: exceeds the budget only if a single turn plus the system turn does. Turns are
      never truncated;
    - ``segmented``: whether the conversation was long enough to be split across tasks. Otherwise
      its windows stay in one partition, so grouping them by conv_id needs no further shuffle.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. Null roles and texts become empty strings, rows with a null conv_id form one
    conversation, and other columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select("conv_id", "turn", role, text)
    segments = _with_token_offsets(_build_segments(normalized, settings), settings)
    return _render_windows(_with_window_spans(segments, settings))


def parse_new_turns(
    text: Column | str = "text", n_repeated: Column | str = "n_repeated"
) -> Column:
    """Parse a window's new turns into an array of unescaped (role, text) structs."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def decode_turn(role: Column, body: Column) -> Column:
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.filter(
        zip_with(roles, texts, decode_turn), lambda _, i: i >= coalesce(n_repeated)
    )


def targets(
    text: Column | str = "text", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""
    return transform(
        loss_spans, lambda s: unescape(substring(text, s.start + 1, s.length))
    )


def _turn_sort_columns() -> list[Column]:
    return [isnull("turn").alias("unnumbered"), col("turn"), col("role"), col("text")]


def _build_segments(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """Return one row per segment. The first ``n_context`` of its ``turns`` are earlier context."""
    size = settings.segment_turns
    counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = broadcast_if_small(
        materialise(counts.where(col("count") > size), "long")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    sorted_turns = sort_array(collect_list(struct(*_turn_sort_columns()))).alias(
        "turns"
    )
    defaults = {"segment": lit(0), "n_context": lit(0), "segmented": lit(False)}
    short_convs = (
        turns.join(long_convs, join_condition, "anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
        .withColumns(defaults)
    )

    position = col("position")
    last = col("count") - 1
    is_system = (position == 0) & (col("role") == "system")
    last_use = when(is_system, last).otherwise(
        least(last, position + settings.history_turns)
    )
    base_segment = floor(position / size)
    long_turns = _with_turn_positions(turns.join(long_convs, join_condition))
    long_turns = long_turns.withColumn(
        "segment", explode(sequence(base_segment, floor(last_use / size)))
    )
    n_context = count_if(col("segment") > base_segment).cast("int").alias("n_context")
    segments = long_turns.groupBy("conv_id", "segment").agg(sorted_turns, n_context)
    return short_convs.unionByName(segments.withColumn("segmented", lit(True)))


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ranking by bucket so that no single task sorts every turn."""
    bucket = struct("conv_id", isnull("turn"), shiftright(col("turn").cast("long"), 10))
    bucketed = turns.withColumn("stretch", bucket)
    running_total = F.sum("n").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch")
    )
    sizes = bucketed.groupBy("stretch").agg(count("*").alias("n"))
    offsets = sizes.select("stretch", (running_total - col("n")).alias("before"))
    row_num = row_number().over(
        Window.partitionBy("stretch").orderBy(*_turn_sort_columns())
    )
    return bucketed.join(offsets, "stretch").withColumn(
        "position", col("before") + row_num - 1
    )


def _with_token_offsets(segments: DataFrame, settings: ChatSettings) -> DataFrame:
    """Escape each segment's turns and add the prefix sums of their token counts."""

    def encode_turn(turn: Column) -> Column:
        return struct(
            turn["role"].alias("role"),
            concat(lit(TURN_START), url_encode(turn["role"]), lit("\n")).alias("head"),
            escape(turn["text"]).alias("body"),
        )

    segments = segments.withColumn("turns", transform("turns", encode_turn))
    tokens = transform(
        "turns", lambda turn: settings.count_tokens(turn["body"]) + _MARKER_TOKENS
    )
    # A later segment starts with the conversation's first turn only if it was copied as context.
    n_earlier = col("segment") * settings.segment_turns
    n_context = col("n_context")
    has_first_turn = (n_context == n_earlier) | (n_context > settings.history_turns)
    n_system = (has_first_turn & (col("turns")[0]["role"] == "system")).cast("int")
    return segments.withColumns(
        {"sums": _prefix_sums(tokens), "n_system": n_system, "n_earlier": n_earlier}
    )


def _with_window_spans(segments: DataFrame, settings: ChatSettings) -> DataFrame:
    """Add ``windows``: the indices of each window's history start, first new turn and end."""
    sums = col("sums")
    n_system = col("n_system")
    n_context = col("n_context")
    budget = settings.max_tokens - sums[n_system]
    n_turns = F.size("turns")

    def start_window(first: Column) -> Column:
        limit = least(
            lit(settings.history_tokens), budget - (sums[first + 1] - sums[first])
        )
        earliest = first - settings.history_turns
        candidates = sequence(greatest(n_system, earliest), greatest(n_system, first))
        valid_starts = F.filter(
            candidates, lambda i: (i >= first) | (sums[first] - sums[i] <= limit)
        )
        return struct(valid_starts[0].alias("history"), first.alias("first"))

    def add_turn(windows: Column, turn: Column) -> Column:
        current = element_at(windows, -1)
        can_split = turn > greatest(current["first"], n_system)
        is_full = can_split & (sums[turn + 1] - sums[current["history"]] > budget)
        return when(is_full, array_append(windows, start_window(turn))).otherwise(
            windows
        )

    windows = aggregate(
        sequence(n_context, n_turns - 1), array(start_window(n_context)), add_turn
    )

    def set_window_end(window: Column, i: Column) -> Column:
        return window.withField(
            "end", coalesce(get("windows", i + 1)["first"], n_turns)
        )

    with_starts = segments.withColumn("windows", windows)
    return with_starts.withColumn("windows", transform("windows", set_window_end))


def _render_windows(segments: DataFrame) -> DataFrame:
    sums, n_system = col("sums"), col("n_system")

    def slice_window(window: Column) -> Column:
        history = window["history"]
        first = window["first"]
        end = window["end"]
        system = F.slice("turns", 1, n_system)
        turns = concat(system, F.slice("turns", history + 1, end - history))
        return struct(
            (col("n_earlier") + first - col("n_context")).alias("first_turn"),
            turns.alias("turns"),
            (n_system + first - history).alias("n_repeated"),
            (sums[n_system] + sums[end] - sums[history]).alias("n_tokens"),
        )

    def build_loss_span(turn: Column, i: Column) -> Column:
        start = (col("starts")[i] + length(turn["head"])).alias("start")
        is_target = (turn["role"] == "assistant") & (i >= col("n_repeated"))
        return when(is_target, struct(start, length(turn["body"]).alias("length")))

    parts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    starts = _prefix_sums(transform("parts", lambda part: length(part)))
    windows = segments.select(
        "conv_id", "segmented", inline(transform("windows", slice_window))
    )
    windows = windows.withColumn("parts", parts).withColumn("starts", starts)
    return windows.select(
        "conv_id",
        "first_turn",
        array_join("parts", "").alias("text"),
        "n_repeated",
        array_compact(transform("turns", build_loss_span)).alias("loss_spans"),
        "n_tokens",
        "segmented",
    )


def _prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    initial = array(lit(0).cast("long"))
    return aggregate(
        numbers, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )
