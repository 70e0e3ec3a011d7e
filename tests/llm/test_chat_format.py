"""Round-trip and invariant tests for chat windows. All conversations are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stockcast.llm.chat_format import (
    DEFAULT_TEMPLATE,
    TURN_OVERHEAD_TOKENS,
    ChatTemplate,
    build_chat_windows,
    compute_conversation_digests,
    parse_chat_windows,
)
from stockcast.llm.jobs import read_table
from tests.llm.support import (
    assert_no_python_udfs,
    count_rows,
    table,
    with_clashing_columns,
)
from tests.support import capture_executed_plans

CONTROL_TOKENS = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]"]
TEXT_FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "\\", "|end|>", "/s>", "😀", "\n"]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def create_conversations_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(table(spark, rows, schema))


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = Counter()
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected[
            conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)
        ] += 1
    return expected


def test_escaping_covers_all_control_tokens_and_is_reversible(spark):
    rng = random.Random(7)
    rows = [("".join(rng.choices(TEXT_FRAGMENTS, k=8)),) for _ in range(3000)]
    escaped_col = DEFAULT_TEMPLATE.escape(col("text"))
    result_df = table(spark, rows, "text string").select(
        "text", escaped_col, DEFAULT_TEMPLATE.unescape(escaped_col)
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(token in escaped for token in CONTROL_TOKENS)


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_end="<<end>>")


def test_short_conversation_fits_in_one_window(spark):
    rows = [(1, 0, "user", "a < b"), (1, 1, "assistant", "é</s>")]
    (window,) = build_chat_windows(create_conversations_df(spark, rows)).collect()
    assert (
        window.text
        == r"<|turn|>user<|text|>a < b<|end|><|turn|>assistant<|text|>é<\/s><|end|>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"é<\/s>"]


@pytest.mark.parametrize("long_turns", [1000, 3])
def test_edge_case_rows_round_trip(spark, as_if_huge, long_turns):
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "assistant", None, "<|text|>\n"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            rng.choice(
                [None, "", "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30)))]
            ),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (50, 0, "system", "alone"), (51, 0, "system", "s" * 900)]
    rows += [(51, 1, "assistant", "x" * 1_000_000), (51, 2, "assistant", "after")]
    windows_df = build_chat_windows(
        create_conversations_df(spark, rows), 60, 15, long_turns=long_turns
    )
    assert count_rows(
        compute_conversation_digests(windows_df), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_windows_respect_token_budget_and_keep_system_turn_and_recent_history(spark):
    rng = random.Random(9)
    token_budget = 200
    history_budget = 40
    sizes = [rng.choice([3, 8, 20, 60, 150, 400]) for _ in range(400)]
    texts = ["rules", *(f"{n}".ljust(size, ".") for n, size in enumerate(sizes))]
    roles = ["system", *["user", "assistant"] * 200]
    input_df = create_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))]
    )

    def collect_windows(long_turns):
        windows_df = build_chat_windows(
            input_df,
            token_budget,
            history_budget,
            "length(text)",
            long_turns=long_turns,
        )
        return parse_chat_windows(windows_df).orderBy("first_token").collect()

    def count_tokens(turn_texts):
        return sum(len(text) + TURN_OVERHEAD_TOKENS for text in turn_texts)

    windows = collect_windows(long_turns=1000)
    offset = 0
    assert collect_windows(long_turns=10) == windows
    for window in windows:
        window_texts = [
            turn.partition("<|text|>")[2] for turn in window.text.split("<|end|>")[:-1]
        ]
        history, new_turns = window_texts[1 : window.n_repeated], slice(
            offset, offset + len(window.turns)
        )
        assert (
            window_texts[0] == "rules"
            and window_texts[window.n_repeated :] == texts[new_turns]
        )
        assert (
            history == texts[offset - len(history) : offset]
            and count_tokens(history) <= history_budget
        )
        assert window.targets == [
            t for r, t in zip(roles[new_turns], texts[new_turns]) if r == "assistant"
        ]
        assert window.n_tokens == count_tokens(window_texts)
        assert window.over_budget == (count_tokens(window_texts) > token_budget)
        assert not window.over_budget or len(window_texts) == 2
        offset = new_turns.stop
    assert offset == len(texts) and any(window.n_repeated > 2 for window in windows)


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            build_chat_windows(create_conversations_df(spark, []))
        ).collect()
        == []
    )


def test_sample_round_trips_without_python_udfs(spark, sample):
    input_df = read_table(spark, sample, "conversations")
    with capture_executed_plans(spark) as plans:
        actual = count_rows(
            compute_conversation_digests(build_chat_windows(input_df)), *DIGEST_COLUMNS
        )
    assert actual == compute_expected_digests(input_df.collect())
    assert_no_python_udfs(plans)
