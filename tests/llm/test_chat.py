"""Formatted conversations read back to their source, whatever the texts hold."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayqc.llm.chat import MARKS, escape, format_turns, parse, read_back, render, unescape

# made-up texts of control strings, backslashes and pieces of both
PIECES = [*(m for pair in MARKS.values() for m in pair), "[ROLE]", "[SAYS]", "[/ROLE]", "<", "[", "\\", "/s>", "<\\/s>", "\n", "é"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]) | TEXTS, TEXTS), max_size=5))
def test_any_conversation_comes_back(turns):
    formatted = "".join(render(role, text)[0] for role, text in turns)
    assert [t[:2] for t in parse(formatted)] == turns


def test_only_conflicting_texts_are_escaped():
    assert render("user", "plain [text]")[0] == "[INST]plain [text][/INST]"
    assert render("assistant", "a</s>b")[0] == "<s>a<\\/s>b</s>"
    assert render("assistant", "a<\\/s>b")[0] == "<s>a<\\\\/s>b</s>"
    assert unescape(escape("</s><\\\\/s>")) == "</s><\\\\/s>"


@pytest.mark.parametrize("broken", ["text", "[INST]a", "[INST]a</s>", "[/INST]", "<s>a</s> ", "[ROLE]a[/ROLE]"])
def test_other_texts_are_no_conversation(broken):
    with pytest.raises(ValueError):
        list(parse(broken))


# made-up turns: out of order, repeated, without role, text, number or conversation
ROWS = [(1, 1, "assistant", "</s> two"), (1, 0, "user", None), (1, 2, "tool", "three"), (1, 2, "tool", "three"),
        (1, None, "assistant", "last"), (None, 0, None, "x"), (2, 0, "assistant", "")]


def test_digests_of_conversations(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumnRenamed("conv_id", "formatted")
    turns = format_turns(rows, conversation="formatted")
    got = {r[0]: r[1:] for r in read_back(turns).collect()}
    said = {1: [("user", ""), ("assistant", "</s> two"), ("tool", "three"), ("tool", "three"), ("assistant", "last")],
            None: [("", "x")], 2: [("assistant", "")]}
    for name, wanted in said.items():
        learned = "".join(text for role, text in wanted if role == "assistant")
        assert got[name] == (len(wanted), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in wanted).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(),
                             sum(len(render(*t)[0]) for t in wanted))
    assert len(got) == len(said)
    assert read_back(format_turns(rows.limit(0), conversation="formatted")).count() == 0
