"""Test quote-based reply linking on threads with a known structure. All messages are synthetic."""

import random

from pyspark.sql import functions as F

from fitloom.llm.conversations import (
    build_conversations,
    link_replies,
    threaded_conversations,
)
from tests.llm.corpus import generate_text
from tests.support import read_table

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Where shall we meet?\nI can do Monday or Friday."
THREAD = [
    (1, 10, "ana", QUESTION),
    (1, 20, "bo", "Is anyone selling a bicycle?"),
    (
        1,
        30,
        "cy",
        "On Sunday, Ana wrote:\r\n> WHERE shall we\r\n> meet? I can do Monday\n> or Friday.\n\nAt the pier.",
    ),
    (
        1,
        40,
        "dee",
        ">> Where shall we meet?\n> > I can do Monday or Friday.\n>At the pier.\nToo windy, as 9 > 5.",
    ),
    (1, 50, "eli", "First:\n\n> I can do Monday or Friday.\n\nFriday, please."),
    (1, 60, "fay", "I am.\n  > Is anyone selling a bicycle?"),
    (1, 70, "gus", "> Nobody wrote this.\n> Said only later.\nStrange."),
    (1, 80, "hal", "Said only later."),
    (2, 90, "ida", "> At the pier.\nThat was in another channel."),
]


def collect_threads(conversations_df, *fields):
    rows = conversations_df.collect()
    return sorted(
        [tuple(message[name] for name in fields) for message in row.messages]
        for row in rows
    )


def test_nested_rewrapped_and_trimmed_quotes(spark):
    messages_df = spark.createDataFrame(THREAD[::-1] + THREAD, SCHEMA)
    messages_df = messages_df.withColumns(
        dict.fromkeys(["message", "parent", "level", "digest"], F.lit("x"))
    )
    assert collect_threads(
        build_conversations(link_replies(messages_df)), "turn", "reply_to", "content"
    ) == [
        [
            (10, None, QUESTION),
            (30, 10, "At the pier."),
            (40, 30, "Too windy, as 9 > 5."),
        ],
        [(20, None, "Is anyone selling a bicycle?"), (60, 20, "I am.")],
        [(50, 10, "First:\n\nFriday, please.")],
        [(70, None, "Strange.")],
        [(80, None, "Said only later.")],
        [(90, None, "That was in another channel.")],
    ]


def test_quotes_of_repeated_templates_link_to_latest_best_match(spark):
    # Each synthetic post repeats one of six overlapping nine-line templates and quotes from two of them.
    rng = random.Random(2)
    lines = [f"line {'x' * (i % 3)}{i:02}" for i in range(20)]
    templates = [rng.sample(lines, 9) for _ in range(6)]
    rows = []
    previous_bodies = []
    expected = set()
    for turn in range(400):
        quote, body = {
            *rng.choice(templates),
            *rng.sample(rng.choice(templates), 3),
        }, rng.choice(templates)
        rows.append(
            (
                1,
                turn,
                "user",
                "\n\n".join([*(f"> {line}" for line in sorted(quote)), *body]),
            )
        )
        scores = [
            (sum(len(line) - 1 for line in quote if line in text), i)
            for i, text in enumerate(previous_bodies)
        ]
        if scores and max(scores)[0]:
            expected.add((turn, max(scores)[1]))
        previous_bodies.append(body)

    linked_df = link_replies(
        spark.createDataFrame(rows, SCHEMA), chain_unquoted=False
    ).dropna(subset="parent")
    assert set(linked_df.select("message.turn", "parent.turn").collect()) == expected


def test_nulls_ties_and_very_long_texts(spark):
    long_text = generate_text(0, 120_000)
    rows = [
        (None, 0, None, long_text),
        (None, None, "user", "> " + long_text.replace("\n", "\n> ")),
        (3, 0, "user", None),
        (3, 1, "user", "one of two"),
        (3, 1, "user", ">" * 50_000 + " deep\ntwo of two"),
    ]
    messages_df = spark.createDataFrame(rows, SCHEMA)
    linked_df = link_replies(messages_df).select(
        "message.conv_id", "message.turn", "text", "parent.turn", "linked_by"
    )
    assert set(linked_df.collect()) == {
        (None, 0, long_text, None, None),
        (None, None, "", 0, "quote"),
        (3, 0, "", None, None),
        (3, 1, "one of two", 0, "order"),
        (3, 1, "two of two", 0, "order"),
    }
    quote_only_df = build_conversations(link_replies(messages_df, chain_unquoted=False))
    assert sorted(len(row.messages) for row in quote_only_df.collect()) == [1, 1, 1, 2]


def test_chats_without_quotes_preserve_turn_order(spark, small_dir):
    chats = (
        read_table(small_dir, "conversations").sort_values("turn").groupby("conv_id")
    )
    expected = sorted(
        list(zip(chat.turn, chat.role, chat.text.str.strip())) for _, chat in chats
    )
    assert (
        collect_threads(
            threaded_conversations(spark, small_dir), "turn", "role", "content"
        )
        == expected
    )
