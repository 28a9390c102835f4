import hashlib
import random
from dataclasses import replace

import pytest

from milepost.llm.chat import (
    ASSISTANT_TEMPLATE,
    Role,
    ChatTemplate,
    format_chats,
    parse_turns,
    summarize_formatted_chats,
)
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import rows, make_df

# All conversations in this module are synthetic.
QUIZ_TEMPLATE = ChatTemplate(
    first_roles=("Question",),
    roles={"Question": Role(("Answer",)), "Answer": Role((), loss=True, may_end=True)},
    opening="### [",
    separator="]:\n",
    closing="\n<|end|>\n",
)


def make_turns_df(spark, records):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(make_df(spark, records, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_follow_template(spark):
    turns = make_turns_df(
        spark, [(1, 5, "Answer", r"a\b"), (1, 2, "Question", "<|end|>?")]
    )
    formatted = rows(format_chats(turns, QUIZ_TEMPLATE), "place", "fault", "segments")
    assert [row[1:] for row in formatted] == [
        (
            None,
            [
                ("### [Question]:\n", False),
                (r"<\|end|>?", False),
                ("\n<|end|>\n", False),
            ],
        ),
        (None, [("### [Answer]:\n", False), (r"a\\b", True), ("\n<|end|>\n", False)]),
    ]


def test_role_validation_reports_each_fault_type(spark):
    cases = {
        "system user assistant tool tool assistant": [None] * 6,
        "assistant": ["out of order"],
        "user user assistant": [None, "out of order", None],
        "user assistant system user assistant": [
            None,
            None,
            "out of order",
            None,
            None,
        ],
        "user robot assistant": [None, "unknown role", None],
        "user assistant user": [None, None, "unfinished"],
    }
    records = [
        (n, *turn, "")
        for n, roles in enumerate(cases)
        for turn in enumerate(roles.split())
    ]
    formatted = rows(
        format_chats(make_turns_df(spark, records[::-1])), "conv_id", "place", "fault"
    )
    assert [row[2] for row in formatted] == sum(cases.values(), [])


@pytest.mark.parametrize("template", [ASSISTANT_TEMPLATE, QUIZ_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    markers = template.control_strings()
    fragments = [*(part for m in markers for part in (m, m[:2], m[1:])), *"\\\\\n a$"]
    messages = [
        ["".join(rng.choices(fragments, k=k)) for k in (2, 8)] for _ in range(500)
    ]
    turns = make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
    formatted = rows(format_chats(turns, template), "place", "segments")
    rendered = "".join(
        segment.text for _, segments in formatted for segment in segments
    )
    assert [rendered.count(m) for m in markers] == [500] * 3
    assert list(map(list, parse_turns(rendered, template))) == messages


def test_long_conversation_round_trips_across_slices(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, *(f"</turn> {n}" for n in range(1500))]
    turns = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    (summary,) = summarize_formatted_chats(
        format_chats(make_turns_df(spark, turns).repartition(3))
    ).collect()
    loss_text = "".join(text or "" for text in texts[1::2])
    assert summary.turns_sha256 == sha256(
        "".join(f"{t[2]}\n{t[3] or ''}\n" for t in turns)
    )
    assert (summary.loss_chars, summary.loss_sha256) == (
        len(loss_text),
        sha256(loss_text),
    )
    assert (summary.n_turns, summary.n_faults, summary.first_fault) == (
        len(texts),
        0,
        None,
    )


def test_handles_nulls_ties_and_duplicates(spark):
    records = [
        *[(None, 0, "user", "twice")] * 2,
        (2, None, "assistant", "last"),
        (2, 7, None, None),
        (3, 0, "user", "tied"),
        (3, 0, "user", "with this"),
    ]
    summaries = rows(
        summarize_formatted_chats(format_chats(make_turns_df(spark, records)))
    )
    assert summaries == rows(
        summarize_formatted_chats(format_chats(make_turns_df(spark, records[::-1])))
    )
    assert [row[:2] for row in summaries] == [(None, 2), (2, 2), (3, 2)]
    assert summaries[0][2] == sha256("user\ntwice\n" * 2)
    assert summaries[1][2] == sha256("\n\nassistant\nlast\n")
    assert summarize_formatted_chats(format_chats(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"first_roles": ("nobody",)},
        {"closing": "\n"},
        {"closing": "<turn>"},
        {"opening": "##"},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(ASSISTANT_TEMPLATE, **change)
