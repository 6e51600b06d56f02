"""Tests for quotation-based reply threading. All messages are synthetic."""

import random
import textwrap

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import get_query_plan, values
from txlake.llm.quotations import thread_by_quotations
from txlake.llm.tables import SCHEMAS


def thread_messages(spark, rows):
    return thread_by_quotations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["conversations"]))
    )


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_threading_handles_nested_rewrapped_and_unmatched_quotations(spark):
    texts = [
        "Shall we meet on Monday? The room is free all day.",
        "Lunch is on me.",
        "On Friday, Kim wrote:\n> SHALL we meet\n> on   Monday?\n\nMonday suits me.",
        "Thanks!\n\nAm 1. Mai schrieb Sam:\n> Lunch is on me",
        ">> The room is free all day.\r\n> Monday suits me.\r\nThen ten o'clock.\r\n> A line nobody sent.\r\nAgreed?",
        "> Only a later message says this.\n2 > 1, as I wrote:\nno quotation here.",
        "Only a later message says this.",
    ]
    result = thread_messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    assert values(
        result, "position", "turn", "reply_to", "depth", "quote_depth", "text"
    ) == [
        (0, 0, None, 0, 0, texts[0]),
        (1, 2, 0, 1, 1, "Monday suits me."),
        (2, 4, 2, 2, 2, "Then ten o'clock.\r\nAgreed?"),
        (3, 1, None, 0, 0, texts[1]),
        (4, 3, 1, 1, 1, "Thanks!"),
        (5, 5, None, 0, 1, "2 > 1, as I wrote:\nno quotation here."),
        (6, 6, None, 0, 0, texts[6]),
    ]
    assert values(result.filter("turn = 4"), "n_quoted", "n_linked") == [(3, 2)]
    assert not any(
        keyword in get_query_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_punctuation_does_not_cause_missed_or_false_quotations(spark):
    texts = [
        "Ça coûte 3.50 €, n'est-ce pas? Version 2 > version 1! See example.org for more.",
        "-> See example.org for more.\n- > See example.org for more.\n. > See example.org for more.",
        "\t> ÇA COÛTE 3,50 – n’est-\n\t> ce pas ?\nOui.",
        "> version 2 > version 1\nAgreed.",
        "> org for more.\nThat is only part of a sentence.",
        "> ...\n>\nNothing was quoted.",
    ]
    result = thread_messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)] * 3
    )
    assert values(result, "turn", "reply_to", "n_quoted", "n_linked", "text") == [
        (0, None, 0, 0, texts[0]),
        (1, None, 0, 0, texts[1]),
        (2, 0, 3, 1, "Oui."),
        (3, 0, 1, 1, "Agreed."),
        (4, None, 1, 0, "That is only part of a sentence."),
        (5, None, 0, 0, "Nothing was quoted."),
    ]


def test_messages_with_different_quotations_are_not_deduplicated(spark):
    rows = [(1, 0, "user", "Tea?"), (1, 1, "user", "Coffee?")]
    rows += [(1, 2, "user", f"> {question}\nYes.") for *_, question in rows]
    assert values(thread_messages(spark, rows), "position", "reply_to", "text") == [
        (0, None, "Tea?"),
        (1, 0, "Yes."),
        (2, None, "Coffee?"),
        (3, 1, "Yes."),
    ]


def test_reconstructs_chain_star_and_random_reply_trees(spark, nothing_fits_in_memory):
    rng, rows, expected = random.Random(9), [], []
    topologies = [
        lambda turn: turn - 1,
        lambda turn: 0,
        rng.randrange,
        lambda turn: rng.choice([None, turn - 1]),
    ]
    for conv_id, (get_parent, size) in enumerate(
        zip(topologies * 2, [70, 60, 50, 33, 1, 2, 4, 8], strict=True)
    ):
        parents = [None, *map(get_parent, range(1, size))]
        bodies = [prose(rng, 30) for _ in parents]
        for turn, parent in enumerate(parents):
            nested_quote = (
                ""
                if parent is None or parents[parent] is None
                else quote_text(bodies[parents[parent]]) + "\n"
            )
            quotation = (
                ""
                if parent is None
                else "\n" + quote_text(nested_quote + bodies[parent])
            )
            rows.append((conv_id, 1000 * turn, "user", bodies[turn] + quotation))
        paths = {None: ()}
        for turn, parent in enumerate(parents):
            paths[turn] = (*paths[parent], turn)
        for position, turn in enumerate(sorted(range(size), key=paths.get)):
            reply_to = None if parents[turn] is None else 1000 * parents[turn]
            expected.append(
                (conv_id, position, reply_to, len(paths[turn]) - 1, bodies[turn])
            )
    assert (
        values(
            thread_messages(spark, rows),
            "conv_id",
            "position",
            "reply_to",
            "depth",
            "text",
        )
        == expected
    )


def test_assigns_one_position_per_distinct_edge_case_row(spark):
    rows = [
        *[(None, 0, None, "hello")] * 2,
        (None, None, "user", "> hello\nlast"),
        (None, 2**63 - 1, "user", None),
        (1, -5, "user", "tie"),
        (1, -5, "assistant", "tie"),
        (2, 0, "user", EDGE_CASE_TEXTS[-1]),
        (2, 1, "user", quote_text(EDGE_CASE_TEXTS[-1]) + "\n" + ">" * 5000 + " deep"),
    ]
    result = thread_messages(spark, rows)
    assert values(
        result, "conv_id", "position", "turn", "reply_to", "quote_depth", "text"
    ) == [
        (1, 0, -5, None, 0, "tie"),
        (1, 1, -5, None, 0, "tie"),
        (2, 0, 0, None, 0, EDGE_CASE_TEXTS[-1]),
        (2, 1, 1, 0, 5000, ""),
        (None, 0, 0, None, 0, "hello"),
        (None, 1, None, 0, 1, "last"),
        (None, 2, 2**63 - 1, None, 0, ""),
    ]
    assert thread_messages(spark, []).isEmpty()
