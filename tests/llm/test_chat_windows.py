"""All conversations in these tests are synthetic."""

from random import Random

from pyspark.sql.functions import col

from bankflow.llm.chat_template import extract_targets, parse_turns
from bankflow.llm.chat_windows import build_chat_windows, summarize_round_trip
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    largest_partition_share,
    physical_plan,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</turn>\n",
    '<turn role="assistant">',
    "\n",
    *'&lt; &amp; &quot; & < "> \\ 😀 turn lt;'.split(),
]


def parse_windows(windows):
    text = col("text")
    parsed_columns = {
        "turns": parse_turns(text),
        "targets": extract_targets(text, col("loss_spans")),
    }
    return (
        windows.withColumns(parsed_columns).orderBy("conv_id", "first_place").collect()
    )


def answers(turns):
    return [text for role, text in turns if role == "assistant"]


def tokens(turns):
    return sum(len(text.split()) + 2 for _, text in turns)


def test_windows_match_hand_computed_example(spark):
    turns = [
        ("system", "be brief"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    windows = build_chat_windows(
        create_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA),
        budget=13,
        history=6,
    )
    first, second = parse_windows(windows)
    assert first.text.startswith(
        '<turn role="system">be brief</turn>\n<turn role="user">q1</turn>\n'
    )
    assert (first.turns, first.targets, first.n_tokens) == (turns[:4], ["a1"], 13)
    assert (second.turns, second.targets, second.n_repeated) == (
        [turns[0], *turns[3:]],
        ["a2"],
        2,
    )


def test_windows_respect_budget_keep_system_turn_and_emit_each_target_once(spark):
    rng, conversations = Random(17), {}
    for conv_id, length in enumerate([1, 2, 5, 9, 40, 700] * 2):
        sizes = rng.choices([0, 3, 8, 20, 45, 90], k=length)
        turns = [
            (("user", "assistant")[n % 2], prose(rng, size))
            for n, size in enumerate(sizes)
        ]
        conversations[conv_id] = [("system", prose(rng, 6))] * (conv_id < 6) + turns
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows = parse_windows(
        build_chat_windows(
            create_df(spark, rng.sample(rows, len(rows)), SCHEMA), budget=80, history=25
        )
    )
    for conv_id, turns in conversations.items():
        position = 0
        system = [turn for turn in turns[:1] if turn[0] == "system"]
        for window in (window for window in windows if window.conv_id == conv_id):
            new_turns = turns[position : position + window.n_new]
            prefix = system if position else []
            history = turns[position - (window.n_repeated - len(prefix)) : position]
            assert (
                window.first_place == position
                and window.turns == prefix + history + new_turns
            )
            assert window.targets == answers(new_turns)
            assert window.n_tokens == tokens(window.turns) and tokens(history) <= 25
            assert window.n_tokens <= 80 or len(window.turns) == len(system) + 1
            preceding_turn = turns[len(system) : position - len(history)][-1:]
            assert (
                not preceding_turn
                or tokens(preceding_turn + history) > 25
                or tokens(preceding_turn + window.turns) > 80
            )
            position += window.n_new
        assert position == len(turns)


def test_control_strings_survive_round_trip(spark):
    rng = Random(18)
    roles = ["assistant", *ADVERSARIAL_FRAGMENTS]
    turns = [
        (
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6))),
        )
        for _ in range(600)
    ]
    windows = parse_windows(
        build_chat_windows(
            create_df(
                spark, [(n // 6, n, *turn) for n, turn in enumerate(turns)], SCHEMA
            )
        )
    )
    assert [turn for window in windows for turn in window.turns] == turns
    assert [text for window in windows for text in window.targets] == answers(turns)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, -5, None, None),
        (1, 0, "system", "only"),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
    ]
    windows = build_chat_windows(with_clashing_columns(create_df(spark, rows, SCHEMA)))
    assert [window.turns for window in parse_windows(windows)] == [
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "last")],
        [("system", "only")],
        [("system", long_text), ("assistant", long_text)],
    ]
    totals = summarize_round_trip(windows).select("conv_id", "n_turns", "loss_chars")
    assert_rows_equal(totals, [(None, 5, 4), (1, 1, 0), (2, 2, len(long_text))])
    assert summarize_round_trip(
        build_chat_windows(create_df(spark, [], SCHEMA))
    ).isEmpty()


def test_large_conversation_avoids_partition_skew_and_python_udfs(spark, large):
    turns = spark.range(20_000).selectExpr(
        "id div 20000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    windows = build_chat_windows(turns)
    assert largest_partition_share(windows) < 0.3
    assert not any(
        keyword in physical_plan(summarize_round_trip(windows))
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
