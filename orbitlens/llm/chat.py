"""Chat formatting with any template, treated as a black box.

A template turns a list of turns into one string.  To learn which characters
belong to which turn, the conversation is rendered after each turn: what a render
adds to the one before is that turn's span.  If a render does not begin with the
one before, the template rewrites history, which is reported, and spans are sought
in the last render alone.  The text inside a span is found by rendering the turn
with a probe in its place.

Defined results: turns are ordered by number (null first), then role and text; a
null role or text is empty; repeated rows are turns of their own; rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
START, END = "<|im_start|>", "<|im_end|>\n"
_PROBE = "\x02probe\x03"


def marked_turns(turns: Turns) -> str:
    """A template with marks around each turn.

    Marks begin with ``<|``.  Inside roles and texts a backslash is put between the
    two characters, and one more where some stand there already, so no text can
    pass for a mark and each can be restored.
    """
    return "".join(f"{START}{_escape(role)}\n{_escape(text)}{END}" for role, text in turns)


def _escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def restored(text: Column) -> Column:
    """The text as it was before ``marked_turns`` escaped it."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The formatted conversation, each turn's (start, end, text start, text end), and whether history is rewritten.

    A turn that the last render leaves out has the span of length zero at its end.
    """
    whole, spans, rewrites = template([]), [], False
    for n in range(1, len(turns) + 1):
        before, whole = whole, template(turns[:n])
        if not whole.startswith(before):
            rewrites = True
        role = turns[n - 1][0]
        probed = template([*turns[:n - 1], (role, _PROBE)])
        at = probed.rfind(_PROBE)
        tail = len(probed) - at - len(_PROBE)
        spans.append((len(before), len(whole), at, len(whole) - tail) if at >= 0 else (len(whole),) * 4)
    if rewrites:
        spans = []
        for n, (role, _) in enumerate(turns):
            probed = template([*turns[:n], (role, _PROBE), *turns[n + 1:]])
            at = probed.rfind(_PROBE)
            end = len(whole) - (len(probed) - at - len(_PROBE))
            spans.append((at, end, at, end) if at >= 0 else (len(whole),) * 4)
    return whole, spans, rewrites


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = marked_turns,
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text``, ``turns`` and ``rewrites_history``.

    ``turns`` has per turn its role, its span, the span of its text and ``loss``,
    true where the text is to be learned.  ``turns`` needs the columns conv_id,
    turn, role and text.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = [(t["role"], t["text"]) for t in batch.column(1)[i].as_py()]
                text, spans, rewrites = turn_spans(rows, template)
                found = [{"role": role, "start": a, "end": b, "text_start": c, "text_end": d, "loss": role == learned_role}
                         for (role, _), (a, b, c, d) in zip(rows, spans)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([text]), pa.array([found], pa.list_(turn)), pa.array([rewrites])],
                    ["conv_id", "text", "turns", "rewrites_history"])

    turn = pa.struct([("role", pa.string()), *[(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")],
                      ("loss", pa.bool_())])
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("rows"))
    return ordered.mapInArrow(
        render, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, text string, turns array<struct<role:string,"
                "start:int,end:int,text_start:int,text_end:int,loss:boolean>>, rewrites_history boolean")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, text to be learned, and their digests."""
    parts = F.split("text", re.escape(END))
    read = F.transform(F.slice(parts, 1, F.size(parts) - 1),
                       lambda p: F.concat(restored(F.substr(p, F.lit(len(START) + 1))), F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: restored(
        F.substr(F.col("text"), t["text_start"] + 1, t["text_end"] - t["text_start"]))), "")
    return format_conversations(turns).select("conv_id", "text", read.alias("read"), learned.alias("learned")).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
