"""Tests for linking replies to the messages they quote. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support.comparing import rows
from trueup.llm.queries import reply_ordered_chats
from trueup.llm.quotations import format_chats, link_replies
from trueup.llm.tables import read_corpus_table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_orders_replies_after_quoted_message_and_strips_quotes(table):
    texts = [
        "Which glue holds on glass?\nAnd is it safe?",
        "Try epoxy.",
        "On Monday, Kim wrote:\r\n> which GLUE holds\r\n> on glass\r\n\r\nSilicone does.",
        "> > Which glue holds on glass?\n> Try epoxy.\nSlow, as 2 > 1.\n>> And is it safe?\nYes.",
        "> Lost words.\n> > Silicone does.\nNot outdoors.",
        "> Said only later.\nWho said that?",
        "Said only later.",
    ]
    records = [(1, 10 * n, "user", text) for n, text in enumerate(texts)]
    records += [(2, 0, "user", "Hello."), (2, 1, "user", "> Try epoxy.")]
    linked_df = link_replies(table(records, MESSAGES_SCHEMA))
    assert rows(
        linked_df, "conv_id", "position", "turn", "reply_to", "quote_level", "content"
    ) == [
        (1, 0, 0, None, None, texts[0]),
        (1, 1, 10, 0, None, "Try epoxy."),
        (1, 2, 30, 10, 1, "Slow, as 2 > 1.\nYes."),
        (1, 3, 20, 0, 1, "Silicone does."),
        (1, 4, 40, 20, 2, "Not outdoors."),
        (1, 5, 50, 40, None, "Who said that?"),
        (1, 6, 60, 50, None, "Said only later."),
        (2, 0, 0, None, None, "Hello."),
        (2, 1, 1, 0, None, ""),
    ]


def test_long_thread_is_ordered_depth_first_and_split_into_parts(table):
    rng = Random(1)
    parents = {n: rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, 300)}

    def traverse(turn):
        return [
            turn,
            *(
                x
                for child in parents
                if parents[child] == turn
                for x in traverse(child)
            ),
        ]

    records = [
        (7, n, "user", f"> Remark {parent}.\nRemark {n}.")
        for n, parent in parents.items()
    ]
    messages_df = table([(7, 0, "user", "Remark 0."), *records], MESSAGES_SCHEMA)
    parts = rows(format_chats(messages_df, part_messages=128), "part", "messages.turn")
    assert parts == [(n, traverse(0)[128 * n : 128 * (n + 1)]) for n in range(3)]


def test_handles_edge_case_messages(table):
    long_text = generate_text(1, 200_000)
    records = [
        (None, None, "b", "last"),
        (None, 1, None, "second"),
        *[(None, 1, "a", "first")] * 3,
    ]
    records += [
        (None, 0, "a", None),
        (5, 0, "a", long_text),
        (5, 1, "b", f"{'>' * 5000} x\n%s"),
    ]
    messages_df = with_conflicting_columns(
        table(records, MESSAGES_SCHEMA), "id digest lines position content"
    )
    chats_df = format_chats(messages_df, "%s: %s;")
    assert rows(chats_df, "conv_id", "n_messages", "text") == [
        (None, 4, "a: first;unknown: second;b: last;"),
        (5, 2, f"a: {long_text};b: %s;"),
    ]
    assert rows(format_chats(table([], MESSAGES_SCHEMA))) == []


def test_preserves_reply_links_across_parts_with_ties_and_duplicates(table):
    expected_by_text = {
        "Yes.": ("Yes.", None),
        "> Is it so?\nYes.": ("Yes.", 1),
        "> > Is it so?\nNo.": ("No.", 2),
    }
    sorted_texts = sorted(
        expected_by_text, key=lambda text: sha256(text.encode()).digest()
    )
    turns = [(0, "a", "Is it so?"), *product((1, None), ("a", None), sorted_texts)]
    conversations = {
        conv_id: turns[: 1 + conv_id % len(turns)] for conv_id in range(400)
    }
    records = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in messages
    ] * 2
    Random(1).shuffle(records)
    chats_df = format_chats(table(records, MESSAGES_SCHEMA), part_messages=5)
    exploded_df = chats_df.selectExpr("conv_id", "part", "inline(messages)")
    assert rows(
        exploded_df,
        "conv_id",
        "part",
        "position",
        "turn",
        "role",
        "content",
        "quote_level",
    ) == [
        (
            conv_id,
            position // 5,
            position,
            turn,
            role,
            *expected_by_text.get(text, (text, None)),
        )
        for conv_id, messages in conversations.items()
        for position, (turn, role, text) in enumerate(messages)
    ]


def test_preserves_order_of_sample_data_without_quotes(spark, sample_dir):
    messages_df = reply_ordered_chats(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    expected = rows(read_corpus_table(spark, sample_dir, "conversations"))
    assert rows(messages_df, "conv_id", "position", "role", "content") == expected
