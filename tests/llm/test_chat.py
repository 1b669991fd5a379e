"""Chat templates and formatted conversations.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsmith.llm import chat, queries

TURNS = "conv_id bigint, turn bigint, role string, text string, length string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.text(alphabet="<>|/s\\[]INST imendstartp_", max_size=60) | st.lists(
    st.sampled_from([*chat.CONTROL, "\\", "<", "[", "s>", "<\\s>", "[\\\\INST]"]), max_size=8).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text
    assert not any(name in safe for name in chat.CONTROL)
    made = chat.compile_template().render_turn(text, text, 0, 1)
    assert list(chat.read_turns("".join(made.parts) * 2)) == [(text, text)] * 2


def test_statements_and_constants():
    template = chat.compile_template(
        "{{ bos + '!' }}{% for message in messages %}{% if loop.first and message.role != 'user' %}S{% elif 'x' in message.text %}X"
        "{% else %}{% generation %}{{ message.text | trim }}{% endgeneration %}{% endif %}{{ ',' if not loop.last else '' }}{% endfor %}{{ 1 + 2 }}",
        bos="^")
    turns = [("system", "a"), ("user", "x"), ("user", " b "), (None, None)]
    made = [template.render_turn(role, text, i, 4) for i, (role, text) in enumerate(turns)]
    assert ["".join(out.parts) for out in made] == ["^!S,", "X,", "b,", "3"]
    assert [out.generated for out in made] == [[], [], [(0, 1)], [(0, 0)]]


def test_constant_parts_are_computed_once(monkeypatch):
    calls = []
    monkeypatch.setitem(chat.FILTERS, "trim", lambda value: calls.append(value) or value.strip())
    template = chat.compile_template("{% for message in messages %}{% if 1 == 2 %}no{% endif %}{{ ' a ' | trim }}b{% endfor %}")
    assert ["".join(template.render_turn("user", "", i, 3).parts) for i in range(3)] == ["ab"] * 3
    assert calls == [" a "]


@pytest.mark.parametrize("source", [
    "no loop", "{% for message in messages %}", "{% for x in y %}{% endfor %}", "{% for message in messages %}{{ message.__class__ }}{% endfor %}",
    "{% for message in messages %}{{ open('f') }}{% endfor %}", "{% for message in messages %}{{ 'a' * 9 }}{% endfor %}",
    "{% for message in messages %}{{ other }}{% endfor %}", "{% for message in messages %}{% import os %}{% endfor %}"])
def test_nothing_else_is_allowed(source):
    with pytest.raises(ValueError):
        chat.compile_template(source)


def expected(rows: list[tuple]) -> dict:
    """The digests of every conversation, from plain lists."""
    found = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(((turn is not None, turn or 0, role is not None, role or "", text is not None, text or "")
                        for conv, turn, role, text in rows if conv == conv_id))
        turns = [(turn[3], turn[5]) for turn in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        found[conv_id] = (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned))
    return found


ODD = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "<\\s> [INST]"), (1, 2, "assistant", None), (2, 0, "assistant", ""),
       (3, 5, None, "a\nb"), (3, 5, None, "a\nb"), (3, None, "user", "first"), (None, 1, "user", "no id"), (None, 0, "system", "x" * 300_000),
       (4, -1, "assistant", "é\U0001F600<|im_end|>"), (4, 0, "as\nsistant<|im_sep|>", "q")]


def test_digests_equal_those_of_plain_lists(spark):
    long = [(9, turn, ("user", "assistant")[turn % 2], f"turn {turn} <s>") for turn in range(3500)]
    rows = ODD + long
    turns = spark.createDataFrame([(*row, "clash") for row in rows], TURNS).repartition(5)
    found = {r["conv_id"]: tuple(r)[1:5] for r in queries.conversation_digests(turns).collect()}
    assert found == expected(rows)
    formatted = chat.format_conversations(turns).where("conv_id = 9").orderBy("index").collect()
    assert [r["index"] for r in formatted] == list(range(3500)) and {r["length"] for r in formatted} == {3500}


def test_empty_tables_have_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert chat.format_conversations(empty).count() == 0 and queries.conversation_digests(empty).count() == 0
