"""Format conversations as training windows under a token budget, using only DataFrame operations.

A conversation that fits the budget becomes one window. In a longer one, turns are bucketed into
grid cells by the prefix sums of their token counts, and the turns that start in a cell form a
span. Cells are smaller than the window capacity; a final turn that still overflows gets its own
span. Spans are independent, so even a single very long conversation is formatted in parallel.

A window contains the system turn, the turns just before its span as history, and the span. The
loss mask covers only the span's assistant texts, so each is a training target exactly once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from stockcast.llm.rows import null_to_empty
from stockcast.llm.running_totals import with_exclusive_running_totals
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small

# Standard heuristic of four bytes per token, for turns without a token count.
ESTIMATED_TOKENS = "ceil(octet_length(text) / 4)"

# Three markers and the role.
TURN_OVERHEAD_TOKENS = 4

# Above this many turns, running totals are computed across range partitions instead of in one task.
LONG_CONVERSATION_TURNS = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `text_start`, text and `turn_end`.

    Within roles and texts, these markers and the `reserved` strings are escaped with a backslash
    after their first character. Already escaped forms are escaped again, so escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings need a first character that none of them has inside"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return regexp_replace(text, self._opener, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, self._opener + r"\\", "$1")

    def render(self, turn: Column) -> Column:
        """Render a turn whose `role` and `text` are already escaped."""
        start, middle, end = map(lit, (self.turn_start, self.text_start, self.turn_end))
        return concat(start, turn["role"], middle, turn["text"], end)

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def _opener(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history_budget: int = 256,
    token_count_sql: str = ESTIMATED_TOKENS,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    long_turns: int = LONG_CONVERSATION_TURNS,
) -> DataFrame:
    """Build windows of at most `budget` tokens from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`; `first_token`, the span's token offset in the conversation; `text`;
    `loss_spans`, each a `start` and exclusive `end` in zero-based code points; `n_repeated`, the
    number of context turns before the span; `n_tokens`; and `over_budget`. History is capped at
    `history_budget` tokens and at a quarter of the window. `token_count_sql` is a SQL expression
    for a text's token count, such as a column of exact counts.

    Turns are never truncated or dropped: a turn that exceeds the budget gets a flagged window.
    The system turn is the first turn, if its role is `system`. Null roles and texts are treated as
    empty, null turn numbers sort last, and ties are broken by role and text. Duplicate rows count
    as separate turns, and null ids form one conversation. Other columns are ignored. Empty input
    returns empty output.
    """
    if budget < 1 or history_budget < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    turns = conversations.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        expr(f"greatest(bigint({token_count_sql}), 0) + {TURN_OVERHEAD_TOKENS}").alias(
            "n_tokens"
        ),
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        turn_counts.filter(col("count") > long_turns).select("long_id")
    )
    is_long = expr("conv_id <=> long_id")

    def build_windows(turns_with_offsets: DataFrame) -> DataFrame:
        return _render_windows(
            _build_window_spans(turns_with_offsets, budget, history_budget, template),
            budget,
            template,
        )

    regular_windows = build_windows(
        _add_offsets_by_window(turns.join(long_ids, is_long, "left_anti"))
    )
    if long_ids.isEmpty():
        return regular_windows
    return regular_windows.union(
        build_windows(
            _add_offsets_by_range_partition(turns.join(long_ids, is_long, "left_semi"))
        )
    )


def parse_chat_windows(
    windows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse windows, adding the span's `turns` and the loss mask's `targets`, both unescaped."""

    def parse_turn(turn: Column) -> Column:
        role = substr(
            substring_index(turn, template.text_start, 1),
            lit(len(template.turn_start) + 1),
        )
        text = substring_index(turn, template.text_start, -1)
        role = template.unescape(role)
        text = template.unescape(text)
        return struct(role.alias("role"), text.alias("text"))

    def extract_target(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    all_turns = array_remove(split("text", re.escape(template.turn_end)), "")
    span_turns = F.filter(all_turns, lambda turn, index: index >= col("n_repeated"))
    return windows.withColumns(
        {
            "turns": transform(span_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text", "n_tokens"]


def _system_turn() -> Column:
    return expr(
        "if(role = 'system' AND before = 0, struct(role, text, n_tokens), NULL)"
    )


def _add_offsets_by_window(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset (`before`) and its conversation's `total` and `system` turn."""
    ordered_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    running_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        turns.withColumn(
            "before", F.sum("n_tokens").over(running_frame) - col("n_tokens")
        )
        .withColumn("total", F.sum("n_tokens").over(full_frame))
        .withColumn("system", F.max(_system_turn()).over(full_frame))
    )


def _add_offsets_by_range_partition(turns: DataFrame) -> DataFrame:
    """Add the same columns as `_add_offsets_by_window`, for conversations too long for one task."""
    turns_with_offsets = with_exclusive_running_totals(
        turns, ["conv_id"], _turn_order(), {"before": "n_tokens"}
    )
    conversation_totals = turns_with_offsets.groupBy(
        col("conv_id").alias("long_id")
    ).agg(F.sum("n_tokens").alias("total"), F.max(_system_turn()).alias("system"))
    return turns_with_offsets.join(
        prepare_skew_lookup(conversation_totals), expr("conv_id <=> long_id")
    )


def _build_window_spans(
    turns: DataFrame, budget: int, history_budget: int, template: ChatTemplate
) -> DataFrame:
    """Return one row per window: `conv_id`, `first_token`, `repeated` context and `own` span turns."""
    bucketed_turns = turns.selectExpr(
        "*",
        # The grid starts after the system turn, whose tokens are reserved in every window.
        "coalesce(system.n_tokens, 0) origin",
        "before - origin start",
        f"greatest({budget} - origin, 1) free",
        f"total <= {budget} fits",
        f"if(fits, 0, least({history_budget}, free div 4)) reach",
        "free - reach room",
        "if(fits, room, greatest(room * 3 div 4, 1)) stride",
        "greatest(start, 0) div stride home",
        "start > home * stride AND start + n_tokens > home * stride + room overhangs",
        "start >= (home + 1) * stride - reach is_recent",
    )

    def escape_turn(turn: Column) -> Column:
        escaped_fields = [
            template.escape(turn[name]).alias(name) for name in ("role", "text")
        ]
        return struct(*escaped_fields, turn["n_tokens"].alias("n_tokens"))

    # `part` is 0 for a cell's span, 1 for its overflow turn, and null for the previous cell's history.
    part = expr("if(cell = home, int(overhangs), NULL)").alias("part")
    entry = struct(
        "start", part, escape_turn(struct("role", "text", "n_tokens")).alias("turn")
    )
    system = when(col("system").isNotNull(), escape_turn(col("system")))
    return (
        bucketed_turns.withColumn(
            "cell", expr("explode(sequence(home, home + int(is_recent)))")
        )
        .groupBy("conv_id", "cell", "origin", "free", "reach")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            first(system).alias("system"),
        )
        .withColumn(
            "part", expr("explode(array_distinct(array_compact(entries.part)))")
        )
        .withColumn("span", expr("filter(entries, entry -> entry.part = part)"))
        .withColumn("start", expr("span[0].start"))
        .withColumn(
            "spare", expr("aggregate(span.turn.n_tokens, free, (rest, n) -> rest - n)")
        )
        .withColumn("earliest", expr("greatest(start - least(reach, spare), 0)"))
        .selectExpr(
            "conv_id",
            "start + origin first_token",
            """concat(
                array_compact(array(if(start > 0, system, NULL))),
                filter(entries, entry -> entry.start >= earliest AND entry.start < start).turn
            ) repeated""",
            "span.turn own",
        )
    )


def _render_windows(spans: DataFrame, budget: int, template: ChatTemplate) -> DataFrame:
    def render_turns(turns: str) -> Column:
        return array_join(transform(turns, lambda turn: template.render(turn)), "")

    def accumulate_loss_spans(state: Column, turn: Column) -> Column:
        position = state["position"] + length(template.render(turn))
        end = position - len(template.turn_end)
        span = struct((end - length(turn["text"])).alias("start"), end.alias("end"))
        with_span = when(
            turn["role"] == "assistant", array_append(state["spans"], span)
        )
        loss_spans = with_span.otherwise(state["spans"])
        return struct(position.alias("position"), loss_spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(
        length(render_turns("repeated")).alias("position"), empty_spans.alias("spans")
    )
    n_tokens = expr(
        "aggregate(concat(repeated, own).n_tokens, 0L, (total, n) -> total + n)"
    )
    return spans.select(
        "conv_id",
        "first_token",
        concat(render_turns("repeated"), render_turns("own")).alias("text"),
        aggregate(
            "own", initial_state, accumulate_loss_spans, lambda state: state["spans"]
        ).alias("loss_spans"),
        size("repeated").alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute checksums of the training windows per `conv_id`, to reconcile with the source.

    `turns_sha256` hashes role, line feed, text and line feed for each of the `n_turns` turns.
    `loss_sha256` hashes the `loss_chars` characters covered by the loss mask. `formatted_chars` is
    the total text length of the `n_windows` windows. Unlike formatting, computing a digest requires
    the whole conversation in one task.
    """

    def concat_in_order(texts: Column) -> Column:
        chunk = struct("first_token", array_join(texts, "").alias("piece"))
        return array_join(sort_array(collect_list(chunk))["piece"], "")

    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")
    targets = concat_in_order(col("targets"))
    return (
        parse_chat_windows(windows, template)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sha2(concat_in_order(lines), 256).alias("turns_sha256"),
            length(targets).cast("bigint").alias("loss_chars"),
            sha2(targets, 256).alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
