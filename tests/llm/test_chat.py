"""Spans found in black-box templates and the round trip of formatted turns."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from peoplestar.llm.chat import escape, format_conversations, instruct, read_instruct, text_spans, unescape

# Made-up turns that imitate markup.
MARKUP = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "<s>", "</s>", "[/INST]", "a", "b", "\n", "é"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "</s>"]), MARKUP), max_size=5))
def test_any_text_survives(turns):
    formatted, spans = text_spans(turns, instruct)
    assert read_instruct(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
    assert all(unescape(escape(text)) == text for _, text in turns)


def test_other_templates():
    tagged = lambda turns: "BEGIN" + "".join(f"\n{role.upper()}: {text} ." for role, text in turns)
    formatted, spans = text_spans([("user", " . a"), ("assistant", ""), ("assistant", "b .")], tagged)
    assert [formatted[a:b] for a, b in spans] == [" . a", "", "b ."]
    only_last = lambda turns: "".join(f"{role}:{text if i == len(turns) - 1 else '...'};" for i, (role, text) in enumerate(turns))
    assert text_spans([("user", "first"), ("assistant", "second")], only_last)[1] is None


def test_conversations(spark):
    # made-up turns, out of order, with gaps and a repeated row
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", None), (2, None, None, "x"), (1, 2, "assistant", "no"), (1, 2, "assistant", "no")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(table).collect()}
    assert read_instruct(found[1]["formatted"]) == [("user", ""), ("assistant", "yes </s>"), ("assistant", "no"), ("assistant", "no")]
    assert [unescape(found[1]["formatted"][a:b]) for a, b in found[1]["loss"]] == ["yes </s>", "no", "no"]
    assert found[2]["loss"] == [] and not found[2]["rewrites"]
    assert format_conversations(table.where("false")).count() == 0
