"""Tests for threading messages by quoted text. All messages and authors are synthetic."""

from sensorloom.llm.quotations import build_chat_transcripts, link_quotations
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows, table

QUESTION = "How do I calibrate the sensor?\nIt drifts every single night.\n\nAnd where is the manual kept?"
REWRAPPED = "> how do I calibrate\r\n> the SENSOR? It drifts every\r\n>single night."
INTERLEAVED = (
    "> And where is the manual kept?\nUpstairs.\n> It drifts every single night.\nOdd."
)
CODE = "Try this:\n```\n>>> calibrate()\n```"


def messages(rows):
    return with_conflicting_columns(
        table("message_id string, sent_at int, role string, text string", rows)
    )


def test_links_replies_to_quoted_messages():
    cases = [
        ("a", 1, QUESTION, None, QUESTION),
        ("b", 2, f"A wrote:\r\n\r\n{REWRAPPED}\r\n{CODE}", "a", CODE),
        ("c", 3, INTERLEAVED, "a", "Upstairs.\nOdd."),
        ("d", 4, "Thanks!\n\n> Upstairs.\n> Odd.", "c", "Thanks!"),
        ("e", 5, "Thanks!", None, "Thanks!"),
        (
            "f",
            6,
            "Welcome.\n> Thanks!\n> C wrote:\n>> Upstairs.\n > > Odd.",
            "d",
            "Welcome.",
        ),
        ("g", 7, "For what?\n> Thanks!", "e", "For what?"),
        (
            "h",
            8,
            "> This message was never archived.\n> > It drifts every single night.\nSame.",
            "a",
            "Same.",
        ),
        ("i", 0, "> It drifts every single night.\nToo early.", None, "Too early."),
        ("j", None, "> For what?", "g", ""),
        ("k", 9, "The log wrote:\n1 > 0", None, "The log wrote:\n1 > 0"),
    ]
    turns_df = link_quotations(
        messages(
            [(msg_id, sent_at, "user", text) for msg_id, sent_at, text, *_ in cases]
        )
    )
    assert_rows(
        turns_df.select("message_id", "reply_to", "text"),
        [(msg_id, *rest) for msg_id, _, _, *rest in cases],
    )
    parts = collect_sorted_rows(
        build_chat_transcripts(turns_df, turns_per_part=4).select(
            "conversation_id", "part", "messages.message_id"
        )
    )
    assert [
        (conversation_id, part, "".join(ids)) for conversation_id, part, ids in parts
    ] == [
        ("a", 0, "abcd"),
        ("a", 1, "fh"),
        ("e", 0, "egj"),
        ("i", 0, "i"),
        ("k", 0, "k"),
    ]


def test_deep_reply_chain_and_high_fan_out(many_partitions):
    chain = [(f"c{n}", n, "user", f"step {n}\n> step {n - 1}") for n in range(40)]
    star = [
        (
            f"s{n}",
            n,
            "user",
            f"reply {n}\n> An announcement" if n else "An announcement",
        )
        for n in range(200)
    ]
    turns_df = link_quotations(messages(chain + star)).select(
        "message_id", "conversation_id", "turn", "depth"
    )
    expected = [(f"c{n}", "c0", n, n) for n in range(40)] + [
        (f"s{n}", "s0", n, min(n, 1)) for n in range(200)
    ]
    assert_rows(turns_df, expected)


def test_edge_case_rows_and_scoped_linking():
    long_text = "\n".join(generate_text(seed, 10) for seed in range(5000))
    rows = [
        (None, None, None, None),
        ("a", 1, "one", long_text),
        ("b", 1, "one", "yes\n> " + long_text.replace("\n", "\n> ")),
        ("b", 1, "one", "yes\n> " + long_text.replace("\n", "\n> ")),
        ("c", 2, "other", "no\n> yes\n" + ">" * 50_000),
    ]
    turns_df = link_quotations(messages(rows), scope="role").select(
        "message_id", "reply_to", "turn", "text"
    )
    replies = [("b", "a", turn, "yes") for turn in (1, 2)]
    assert_rows(
        turns_df,
        [
            (None, None, 0, ""),
            ("a", None, 0, long_text),
            *replies,
            ("c", None, 0, "no"),
        ],
    )


def test_empty_input_returns_no_conversations():
    assert build_chat_transcripts(link_quotations(messages([]))).isEmpty()
