"""Encode texts to the token ids of byte-level BPE tokenizer files.

``Encoder`` gives what the tokenizers library gives for the same file, without added
special tokens, truncation or padding.  Where a vocabulary works word by word, what stands
between two ASCII spaces is encoded once and remembered.  Texts in the Latin-1 range, where
the split rules are simple, take a faster route with the same vocabulary; others go to the
library.  Long stretches without a split, in any script, are encoded in halves.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache

import numpy as np

LEAF_CHARACTERS = 256
LEAF_THREADS = 2
REMEMBERED_CHUNKS = 500_000
END = "\0"

# Latin-1 without control characters and the digits that are not decimal
_PLAIN = bytes(c for c in range(256) if c in b"\t\n\r\x0b\x0c" or 32 <= c < 127 or c >= 160 and c not in b"\xb2\xb3\xb9\xbc\xbd\xbe")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """The ids, as bytes, of what stands between spaces; worked out when first asked for."""

    def __init__(self, encode: Callable[[str | bytes], Iterable[int]]) -> None:
        self.encode = encode

    def __missing__(self, chunk: str | bytes) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= LEAF_CHARACTERS:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


class Encoder:
    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        suffix = described["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix)
        special = {x["content"] for x in described["added_tokens"]}
        self.marks = tuple(special)
        self.names = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.codes = _byte_characters()
        self.chunks = _Remembered(self._chunk)

        def as_bytes(token: str) -> bytes:
            end = b""
            if suffix and token.endswith(suffix):
                token, end = token[:-len(suffix)], END.encode()
            return bytes(self.codes[c] for c in token) + end

        ranks = {as_bytes(t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding(path, pat_str=r"[^\x00]*\x00|[^\x00]+" if suffix else _SPLIT,
                                      mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit numbers."""
        plain = self._is_plain(text)
        if self.by_word:  # no token and no split rule reaches across a space
            chunks = text.lower().split() if plain else text.encode().split()
            return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), dtype=np.uint32)
        if plain and max(map(len, text.split(" "))) <= LEAF_CHARACTERS:
            return self.fast.encode_to_numpy(text)
        return np.array(self._with_long_words(_PIECES.findall(text), "") if plain else self._by_library(text), dtype=np.uint32)

    def _is_plain(self, text: str) -> bool:
        try:
            return not text.encode("latin-1").translate(None, _PLAIN) and not any(m in text for m in self.marks)
        except UnicodeEncodeError:
            return False

    def _chunk(self, chunk: str | bytes) -> list[int]:
        """The ids of a chunk: lower-cased text from a plain text, or UTF-8 from any other."""
        if isinstance(chunk, bytes):
            text = chunk.decode()
            if not self._is_plain(text):
                return self._by_library(text)
            chunk = text.lower()
        return self._with_long_words(_WORDS.findall(chunk), END)

    def _by_library(self, text: str) -> list[int]:
        """Encode with the library, but long stretches piece by piece."""
        if max(map(len, text.split(" "))) <= LEAF_CHARACTERS:
            return self.library.encode(text, add_special_tokens=False).ids
        ids: list[int] = []
        for part in re.split(f"({'|'.join(map(re.escape, self.marks))})", text) if self.marks else [text]:
            if part in self.marks:
                ids.append(self.library.token_to_id(part))
                continue
            if self.library.normalizer:
                part = self.library.normalizer.normalize_str(part)
            for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                ids += self.encode_unsplit(bytes(map(self.codes.__getitem__, piece)).decode() + (END if self.by_word else ""))
        return ids

    def _with_long_words(self, words: list[str], end: str) -> list[int]:
        ids: list[int] = []
        for word in words:
            ids += self.encode_unsplit(word + end)
        return ids

    @cached_property
    def _unsplit(self):
        """The vocabulary without split rules."""
        import tiktoken

        return tiktoken.Encoding(f"{self.fast.name}:unsplit", pat_str=r"(?s).+", mergeable_ranks=self.fast._mergeable_ranks, special_tokens={})

    def decode(self, ids: np.ndarray) -> str:
        """What the library decodes, special tokens included."""
        if self.library.decoder is None:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def encode_unsplit(self, text: str) -> list[int]:
        """The ids of one stretch that no split rule divides, whatever its length.

        The stretch is halved down to leaves, which are encoded in parallel; then
        neighbours are joined, level by level.
        """
        if len(text) <= LEAF_CHARACTERS:
            return self._piece(text.encode())
        leaves = [text[i:i + LEAF_CHARACTERS] for i in range(0, len(text), LEAF_CHARACTERS)]
        parts = self._unsplit.encode_ordinary_batch(leaves, num_threads=LEAF_THREADS)
        while len(parts) > 1:
            joined = [self._joined(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0]

    def _piece(self, data: bytes) -> list[int]:
        return self.fast._encode_single_piece(data)

    def _agree(self, a: int, b: int) -> bool:
        """Whether two tokens may stand side by side; if all neighbours may, the ids are right."""
        return self._piece(self.fast.decode_tokens_bytes([a, b])[0] + self.fast.decode_tokens_bytes([b])[0]) == [a, b]

    def _joined(self, left: list[int], right: list[int]) -> list[int]:
        """Re-encode a growing window around the join until both its ends agree with the rest."""
        size = 0
        while True:
            a, b = left[:len(left) - size] if size else left, right[size:]
            window = self._piece(b"".join(self.fast.decode_tokens_bytes(left[len(a):] + right[:size]))) if size else []
            line = a[-1:] + window + b[:1]
            checks = ([line[:2]] if a else []) + ([line[-2:]] if b else [])
            if all(self._agree(*pair) for pair in checks if len(pair) == 2):
                return a + window + b
            size = 2 * size or 1


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python worker."""
    return Encoder(path)
