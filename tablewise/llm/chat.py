"""Render conversations as training text with a loss mask aligned to tokens.

A turn is ``### role: text </turn>`` on its own line.  Inside roles and texts,
characters that could start a control string are escaped with a backslash, so
:func:`read_turns` gives back exactly what went in.  A conversation is rendered
and encoded once; the sorted spans of its assistant texts are then intersected
with the sorted spans of its tokens by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.tokens import share_tokenizer

START, MIDDLE, END = "### ", ": ", " </turn>\n"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_CONTROL_IN_ROLE = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*) </turn>\n", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the character spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + _CONTROL_IN_ROLE.sub(r"\\\g<0>", role or "") + MIDDLE
        body = _CONTROL.sub(r"\\\g<0>", text or "")
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation, unescaped."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def learned_spans(tokens: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens touch an assistant text, and the characters learned through them.

    Both arguments are sorted (start, end) rows.  Touching pieces are joined, so each
    character counts once even when several tokens share it.
    """
    mask, spans = np.zeros(len(tokens), bool), []
    firsts = np.searchsorted(tokens[:, 1], turns[:, 0], side="right")
    lasts = np.searchsorted(tokens[:, 0], turns[:, 1], side="left")
    for (start, end), first, last in zip(turns.tolist(), firsts.tolist(), lasts.tolist()):
        mask[first:last] = True
        held = np.clip(tokens[first:last], start, end)
        reach = np.maximum.accumulate(held[:, 1]) if len(held) else held[:, 1]
        breaks = np.flatnonzero(held[1:, 0] > reach[:-1]) + 1
        cuts = [0, *breaks.tolist(), len(held)]
        spans += [(int(held[a, 0]), int(reach[b - 1])) for a, b in zip(cuts, cuts[1:]) if b > a]
    return mask, spans


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as one row per conversation.

    Returns conv_id, formatted, ids (array<int>), loss_mask (array<boolean>, one per id)
    and loss_spans (array of [start, end) characters of ``formatted`` that are learned).
    Turns are put in order of turn (nulls first), then role and text; repeated rows are
    repeated turns.  Null roles and texts count as empty, and rows whose conv_id is null
    are one conversation.
    """
    definition = share_tokenizer(turns.sparkSession, tokenizer_path)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def finish(done: list[tuple]) -> pa.RecordBatch:
            rendered = [render(rows) for _, rows in done]
            ids, masks, learned = [], [], []
            for text, spans in rendered:
                encoding = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
                mask, found = learned_spans(offsets, np.array(spans, np.int64).reshape(-1, 2))
                ids.append(encoding.ids), masks.append(mask), learned.append([list(s) for s in found])
            return pa.record_batch(
                [pa.array([key for key, _ in done], key_type), pa.array([t for t, _ in rendered], pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())), pa.array(learned, pa.list_(pa.list_(pa.int64())))],
                ["conv_id", "formatted", "ids", "loss_mask", "loss_spans"],
            )

        done: list[tuple] = []
        for batch in batches:
            key_type = batch.schema.field("conv_id").type
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if not done or done[-1][0] != key:
                    if len(done) == 500:
                        yield finish(done)
                        done = []
                    done.append((key, []))
                done[-1][1].append((role, text))
        if done:
            yield finish(done)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(shape, f"conv_id {kind}, formatted string, ids array<int>, loss_mask array<boolean>, loss_spans array<array<bigint>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts read back from formatted conversations.

    Returns conv_id, turns (array of role and text), loss_text (all text under the loss
    mask, unescaped) and formatted_chars.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            learned = ["".join(unescape(text[a:b]) for a, b in spans) for text, spans in zip(texts, batch["loss_spans"].to_pylist())]
            yield pa.record_batch(
                [batch["conv_id"], pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["conv_id", "turns", "loss_text", "formatted_chars"],
            )

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read, f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")
