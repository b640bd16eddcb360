"""Format conversations for training and find the text that counts for the loss.

A chat template is a black box: turns in, one string out. To learn where a turn
ends up, the conversation is rendered turn by turn and consecutive outputs are
compared. What the new output adds belongs to the new turn; two probes with
one-letter texts show which part of it is markup. A template that changes what
it wrote for earlier turns is detected, and no loss is marked there, since the
spans found before no longer hold.

Defined cases: turns are ordered by turn, role and text, repeated rows are turns
of their own; a NULL role or text is empty; an empty table has no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
_CONTROL = r"/?(?:s>|INST\])"


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, so that none is left."""
    return re.sub(rf"([<\[])(\\*)({_CONTROL})", r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)({_CONTROL})", r"\1\2\3", text)


def instruct(turns: list[Turn]) -> str:
    """Each turn between <s> and </s>, its role between [INST] and [/INST]."""
    return "".join(f"<s>[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


def read_instruct(formatted: str) -> list[Turn]:
    """The turns that ``instruct`` wrote."""
    found = re.findall(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def text_spans(turns: list[Turn], render: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and the span of each turn's text in it, or None
    in place of the spans if the template rewrites earlier turns."""
    done, spans = render([]), []
    for k, (role, _) in enumerate(turns):
        now = render(turns[:k + 1])
        probes = [render([*turns[:k], (role, letter)]) for letter in "ab"]
        if not all(x.startswith(done) for x in (now, *probes)):
            return render(turns), None
        head = len(os.path.commonprefix([p[len(done):] for p in probes]))
        spans.append((len(done) + head, len(now) - (len(probes[0]) - len(done) - head - 1)))
        done = now
    return done, spans


def format_conversations(conversations: DataFrame, render: Callable[[list[Turn]], str] = instruct,
                         loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text, the ``loss`` spans (start and end, in
    characters) of that role's texts, and whether the template ``rewrites`` history."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, rows in zip(frame["conv_id"], frame["turns"]):
                turns = [(r["role"], r["text"]) for r in rows]
                formatted, spans = text_spans(turns, render)
                loss = [list(s) for s, (role, _) in zip(spans or [], turns) if role == loss_role]
                out.append((conv_id, formatted, loss, spans is None))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "loss", "rewrites"])

    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    return turns.mapInPandas(run, "conv_id long, formatted string, loss array<array<int>>, rewrites boolean")
