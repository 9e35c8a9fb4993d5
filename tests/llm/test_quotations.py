import random

from cardrisk.llm.quotations import format_conversations, link_replies
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import generate_words, with_conflicting_columns

MESSAGE_SCHEMA = "message_id bigint, sent_at int, role string, text string"
LONG_TEXT = " ".join(generate_words(100_000, 1))
# Synthetic test messages.
MESSAGES = [
    (
        1,
        10,
        "user",
        "How do I sort a list?\nIt holds a million names.\n\nSent from my phone",
    ),
    (
        2,
        20,
        "assistant",
        "Kim wrote:\r\n> how do I  sort a\r\n> list? It holds a million\r\n"
        ">names.\r\nUse the built-in sort.",
    ),
    (
        3,
        30,
        "user",
        ">> How do I sort a list?\n> Use the built-in sort.\nThanks, a > b now.",
    ),
    (
        3,
        30,
        "user",
        ">> How do I sort a list?\n> Use the built-in sort.\nThanks, a > b now.",
    ),
    (4, 40, None, " > It holds a million names.\nThat fits in memory."),
    (
        5,
        50,
        "user",
        "> > Use the built-in sort.\n> a message that was deleted\nAgreed entirely.",
    ),
    (
        6,
        5,
        "user",
        "> That fits in memory.\nThis quotes the future.\n\nSent from my phone",
    ),
    (7, 60, "user", "> Sent from my phone\n\n> Agreed entirely.\nSo do I."),
    (8, None, "user", None),
    (8, 70, "user", ""),
    (None, 80, "user", LONG_TEXT),
    (9, 80, "user", f"> {LONG_TEXT}\nToo long."),
]


def test_links_replies_to_quoted_messages(spark):
    turns_df = link_replies(
        with_conflicting_columns(create_literal_df(spark, MESSAGES, MESSAGE_SCHEMA))
    )
    assert_rows_equal(
        turns_df.select(
            "conversation_id", "turn", "message_id", "parent_id", "depth", "content"
        ),
        [
            (1, 1, 1, None, 0, MESSAGES[0][3]),
            (1, 2, 2, 1, 1, "Use the built-in sort."),
            (1, 3, 4, 1, 1, "That fits in memory."),
            (1, 4, 3, 2, 2, "Thanks, a > b now."),
            (1, 5, 5, 2, 2, "Agreed entirely."),
            (1, 6, 7, 5, 3, "So do I."),
            (6, 1, 6, None, 0, "This quotes the future.\n\nSent from my phone"),
            (8, 1, 8, None, 0, ""),
            (8, 1, 8, None, 0, ""),
            (None, 1, None, None, 0, LONG_TEXT),
            (None, 2, 9, None, 1, "Too long."),
        ],
    )
    parts_df = format_conversations(turns_df, "%s: %s\n", turns_per_part=2)
    assert parts_df.count() == 7
    assert collect_sorted_rows(
        parts_df.filter("part = 1").select("messages.message_id", "text")
    ) == [([4, 3], "unknown: That fits in memory.\nuser: Thanks, a > b now.\n")]


def test_reconstructs_random_threads_with_long_chain_and_hot_key(
    spark, nothing_is_small
):
    rng, rows, expected = random.Random(1), [], {}
    for message_id in range(300):
        candidates = (
            [message_id - 1]
            if message_id < 20
            else [None, 0, rng.randrange(message_id)]
        )
        parent_id = rng.choice(candidates) if message_id else None
        quote = "" if parent_id is None else f"> made-up message {parent_id}\n"
        rows.append(
            (message_id, message_id, "user", f"{quote}made-up message {message_id}")
        )
        root_id, depth = (
            (message_id, -1) if parent_id is None else expected[parent_id][2:]
        )
        expected[message_id] = (message_id, parent_id, root_id, depth + 1)
    turns_df = link_replies(create_literal_df(spark, rows, MESSAGE_SCHEMA))
    links_df = turns_df.select("message_id", "parent_id", "conversation_id", "depth")
    assert_rows_equal(links_df, expected.values())


def assert_parents(spark, messages):
    """Assert the reply links for ``messages``: (id, expected parent id, text) tuples in send order."""
    rows = [(message_id, message_id, "user", text) for message_id, _, text in messages]
    root_ids = {}
    for message_id, parent_id, _ in messages:
        root_ids[message_id] = root_ids.get(parent_id, message_id)
    turns_df = link_replies(create_literal_df(spark, rows, MESSAGE_SCHEMA))
    assert_rows_equal(
        turns_df.select("message_id", "parent_id", "conversation_id"),
        [
            (message_id, parent_id, root_ids[message_id])
            for message_id, parent_id, _ in messages
        ],
    )


def test_nested_quotes_disambiguate_identical_replies(spark, either_join):
    # Synthetic test messages.
    messages = [
        (1, None, "The printer is stuck."),
        (2, None, "The router blinks.\nIt began today."),
        (3, None, "The screen stays dark."),
        (
            4,
            1,
            "Kim wrote:\n> The printer is stuck.\nPlease restart it.\nThen call us.",
        ),
        (
            5,
            2,
            "Kim wrote:\n> The router blinks.\n> It began today.\n"
            "Please restart it.\nThen call us.",
        ),
        (
            6,
            4,
            "> > The printer is stuck.\n> Please restart it.\n> Then call us.\nThat helped.",
        ),
        (
            7,
            5,
            "> Kim wrote:\n>\n>\n>> The router\n>> blinks. It began today.\n"
            "> Please restart it. Then\n> call us.\nThat helped.",
        ),
        (
            8,
            7,
            ">>> The router blinks. It began today.\n>> Please restart it. Then call us.\n"
            "> That helped.\nOnly the third level differs.",
        ),
        (9, 5, ">> It began today.\n> Then call us.\nBoth quotes are trimmed."),
        (
            10,
            3,
            ">> The screen stays dark.\n> Please restart it.\nMy parent was deleted.",
        ),
        (
            11,
            3,
            "> Kim wrote:\n>> The screen stays dark.\nAn attribution is no passage.",
        ),
    ]
    assert_parents(spark, messages)


def test_ambiguous_quotes_link_to_earliest_message(spark):
    # Synthetic test messages.
    messages = [
        (1, None, "Tell me a story.\nKeep it short."),
        (2, None, "Tell me a story.\nKeep it short."),
        (3, 1, "> Tell me a story.\n> Keep it short.\nOnce upon a time."),
        (4, 1, "> Keep it short.\nI will try to."),
        (5, None, "How do tales begin?"),
        (6, 5, "> How do tales begin?\nOnce upon a time."),
        (7, 5, "> How do tales begin?\nOnce upon a time."),
        (8, 6, ">> How do tales begin?\n> Once upon a time.\nYou both say so."),
    ]
    assert_parents(spark, messages)


def test_short_quotes_link_only_when_source_is_unambiguous(spark):
    # Synthetic test messages.
    messages = [
        (1, None, "你好吗？"),
        (2, 1, "> 你好吗？\nYes."),
        (3, None, "Is the shop open today?"),
        (4, 3, "> Is the shop open today?\nYes."),
        (5, 4, ">> Is the shop open today?\n> Yes.\nThanks!"),
        (6, 2, ">> 你好吗？\n> Yes.\nGlad to hear it."),
        (7, 5, "> Thanks!\nYou are welcome."),
        (8, 7, "> You are welcome.\nYes.\nSee you there."),
        (9, 8, ">> You are welcome.\n> Yes.\nThis quote is trimmed."),
        (10, None, "> Yes.\nNothing tells whose yes this is."),
    ]
    assert_parents(spark, messages)


def test_quotes_link_only_within_same_group(spark):
    # Synthetic test messages.
    rows = [(1, 1, "a", "a common remark"), (2, 2, "b", "> a common remark")]
    turns_df = link_replies(
        create_literal_df(spark, rows, MESSAGE_SCHEMA), within=["role"]
    )
    assert_rows_equal(
        turns_df.select("message_id", "parent_id"), [(1, None), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            link_replies(create_literal_df(spark, [], MESSAGE_SCHEMA))
        ).count()
        == 0
    )
