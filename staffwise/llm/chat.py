"""Render conversations for training, with a loss mask on what the assistant says.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  The three marks are special tokens, so no
token crosses the edge of a text.  Where a role or text itself has ``<|``, a
backslash goes between the two characters, and one more where there are some already; this
can be undone exactly.  Conversations are encoded once, with the characters that each token
covers; binary search of the sorted turn spans then tells the tokens that count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.encoders import tokenizer_file
from staffwise.llm.tables import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
PART_CHARACTERS = 1 << 18
PART_SCHEMA = ("conv_id long, part long, n_turns long, text string, "
               "ids array<int>, starts array<int>, ends array<int>, in_loss array<boolean>")


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token (start, end) meets one of the ``spans``, which are sorted and disjoint."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    if not len(spans):
        return np.zeros(len(starts), dtype=bool)
    at = np.searchsorted(spans[:, 1], starts, side="right")
    return (at < len(spans)) & (spans[np.minimum(at, len(spans) - 1), 0] < ends)


def _rendered(turns: list[tuple[str, str]], tokenizer: str) -> list:
    text, size, spans = [], 0, []
    for role, said in turns:
        head = f"{TURN}{escaped(role)}{TEXT}"
        said = escaped(said)
        if role == LEARNED_ROLE:
            spans.append((size + len(head), size + len(head) + len(said)))
        text += [head, said, END]
        size += len(head) + len(said) + len(END)
    whole = "".join(text)
    encoding = _tokenizer(tokenizer).encode(whole, add_special_tokens=False)
    starts, ends = np.array(encoding.offsets, dtype=np.int32).reshape(-1, 2).T
    mask = loss_mask(starts, ends, np.array(spans, dtype=np.int64).reshape(-1, 2))
    return [len(turns), whole, encoding.ids, starts, ends, mask]


def formatted(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Rendered and encoded conversations, from rows (conv_id, turn, role, text).

    One row for each part of a conversation, in order of ``part``: its text, token ids, the
    characters ``starts`` to ``ends`` of each token, and whether it is ``in_loss``.
    Conversations of up to ``PART_CHARACTERS`` have one part; longer ones are divided
    between turns, so that memory stays bounded.  Turns with the same number go by role, then
    text, and repeated rows count each time.  A null role or text is empty.  Rows with a null
    conv_id are left out.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
        names = [x.split()[0] for x in PART_SCHEMA.split(", ")]
        conv, part, turns, size, rows = None, 0, [], 0, []

        def ended() -> None:
            if turns:
                rows.append([conv, part, *_rendered(turns, tokenizer)])

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != conv or size > PART_CHARACTERS:
                    ended()
                    conv, part, turns, size = conv_id, part + 1 if conv_id == conv else 0, [], 0
                turns.append((role, text))
                size += len(role) + len(text)
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
                    rows.clear()
        ended()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, PART_SCHEMA)


def turns_of(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a rendered text."""
    turns = [x.split(TEXT) for x in text.removeprefix(TURN).removesuffix(END).split(END + TURN)]
    return [(unescaped(role), unescaped(said)) for role, said in turns]


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under a loss mask, one for each run of tokens in it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [unescaped(text[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def summarized(parts: DataFrame) -> DataFrame:
    """One row for each formatted conversation, with digests of its turns and of what is learned.

    Only texts move to put the parts of a conversation in order; the tokens stay where they are.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = ["".join(learned_texts(text.as_py(), *(x.values.to_numpy(zero_copy_only=False) for x in tokens)))
                       for text, *tokens in zip(*(batch.column(i) for i in (3, 5, 6, 7)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(learned, pa.string())],
                                             names=[*batch.schema.names[:4], "learned"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv, rows = None, []
        for batch in batches:
            for conv_id, n, text, learned in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if conv_id != conv:
                    conv = conv_id
                    rows.append([conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                row = rows[-1]
                for role, said in turns_of(text):
                    row[2].update(f"{role}\n{said}\n".encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[1] += n
                row[5] += len(text)
            done = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows[:-1]]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=names)
                del rows[:-1]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([x.hexdigest() if hasattr(x, "hexdigest") else x]) for x in rows[0]], names=names)

    texts = parts.mapInArrow(learn, ", ".join(PART_SCHEMA.split(", ")[:4]) + ", learned string")
    return texts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, store the result, and describe each as read back."""
    return summarized(stored(formatted(conversations, tokenizer_file("byte_bpe_50k.json")), "formatted-conversations"))
