"""Chat formatting by incremental black-box rendering.

Training on chats needs to know which characters of the rendered conversation
each turn became, since only the assistant's text bears loss.  A template is
treated as a black box: a function from turns to a string.  Every prefix of the
conversation is rendered, and consecutive outputs are compared.  What the next
output adds is the new turn's span.  Where an output doesn't begin with the one
before, the template rewrites history (as some do that drop earlier reasoning),
and the conversation is flagged.  Within its span, a turn's text is located by
rendering two one-character probes in its place: the outputs part where the
text begins.

:func:`markup` is a template of marked turns.  Its control strings begin with
``<|``; in texts, that pair gets a backslash between its characters, and one
more where there are some already, so that any text can be read back.

Defined results: a null role or text counts as empty; turns are ordered by
number, null first, then by role and text; repeated rows are separate turns; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>\n"
_PROBES = "\ue000", "\ue001"  # private-use characters


def escape(text: str) -> str:
    """The text without ``<|``; see :func:`unescape`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def markup(turns: list[Turn]) -> str:
    """Marked turns: start mark, role, line break, text, end mark."""
    return "".join(f"{START}{_one_line(escape(role))}\n{escape(text)}{END}" for role, text in turns)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def parse_markup(formatted: str) -> list[Turn]:
    """The turns that :func:`markup` was given."""
    turns = []
    for block in formatted.split(START)[1:]:
        role, _, text = block.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def locate_turns(turns: list[Turn], render: Render) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Output, spans and whether the template rewrites history.

    A span has the start and end of the turn and of its text, in code points of
    the output at that turn.
    """
    before, spans, rewrites = "", [], False
    for n, (role, _) in enumerate(turns, 1):
        output = render(turns[:n])
        first, second = (render([*turns[: n - 1], (role, probe)]) for probe in _PROBES)
        rewrites |= not output.startswith(before)
        text = len(os.path.commonprefix([first, second]))
        start = len(before) if output.startswith(before) else len(os.path.commonprefix([before, output]))
        spans.append((start, len(output), text, len(output) - (len(first) - text - 1)))
        before = output
    return before, spans, rewrites


def format_conversations(conversations: DataFrame, render: Render = markup) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans (role, start, end, text_start, text_end), rewrites_history.

    ``conversations`` has conv_id, turn, role and text, one row per turn.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, told in zip(batch["conv_id"], batch["turns"]):
                said = [(t["role"] or "", t["text"] or "") for t in told]
                output, spans, rewrites = locate_turns(said, render)
                rows.append((conv_id, output, [(role, *span) for (role, _), span in zip(said, spans)], rewrites))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "spans", "rewrites_history"])

    span = "array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>"
    return turns.mapInPandas(formatted, f"conv_id {kind}, formatted string, spans {span}, rewrites_history boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what marked conversations hold, for a check of a stored training set.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break
    of each turn), loss_chars and loss_sha256 (the assistant's texts under the
    loss mask), formatted_chars.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, output, spans in zip(batch["conv_id"], batch["formatted"], batch["spans"]):
                turns = parse_markup(output)
                loss = "".join(unescape(output[s["text_start"] : s["text_end"]]) for s in spans if s["role"] == "assistant")
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), digest(told), len(loss), digest(loss), len(output)))
            yield pd.DataFrame(
                rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            )

    return formatted.select("conv_id", "formatted", "spans").mapInPandas(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
