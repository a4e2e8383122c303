"""Token ids of whole texts for vocabularies whose words end in a marked token.

The vocabulary drops white space, so a text's ids are its words' ids in a row.
Each worker keeps the ids of the words it has met; new words are encoded
together, with NUL standing for the word end. Words that NUL or special tokens
could touch, or that hold characters newer than Python's Unicode tables, go
through the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_END = "</w>"
_KNOWN_WORDS = 100_000
# White space to Python's str.split, but not to the tokenizer.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _unassigned(words: list[str]) -> set[str]:
    """The words that hold a character which Python's Unicode tables do not know."""
    unknown = {c for c in set("".join(words)) if unicodedata.category(c) == "Cn"}
    return {w for w in words if not unknown.isdisjoint(w)} if unknown else set()


class Encoder:
    """Encodes texts as little-endian 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            bytes(letters[c] for c in token.removesuffix(_END))
            + b"\0" * token.endswith(_END): rank
            for token, rank in vocabulary.items()
        }
        self.words = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}
        )
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[rank for token, rank in vocabulary.items() if token.endswith(_END)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(path: str) -> Encoder:
        """The worker's encoder for ``path``, kept between tasks."""
        return Encoder(path)

    def _plain(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4"
        ).tobytes()

    def _learn(self, words: list[str]) -> None:
        odd = {w for w in words if "\0" in w or "<|" in w or "Σ" in w} | _unassigned(words)
        self.known.update((w, self._plain(w)) for w in odd)
        words = [w for w in words if w not in odd]
        if not words:
            return
        text = unicodedata.normalize("NFC", " ".join(words)).lower()
        marked = self.split.sub("\\g<0>\0", text)
        parts = np.cumsum([w.count("\0") for w in marked.split(" ")])
        ids = np.array(self.words.encode_ordinary(marked.replace(" ", "")), dtype="<u4")
        stops = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.append(0, parts)] * 4
        raw = ids.tobytes()
        self.known.update(zip(words, (raw[a:b] for a, b in zip(stops[:-1], stops[1:]))))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes, four to an id."""
        if _SEPARATORS.search(text):
            return self._plain(text)
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > _KNOWN_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))

    def pieces(
        self, doc_id: int, text: str, size: int, end_id: int
    ) -> list[tuple[int, int, int, int, int]]:
        """(document, piece, start, length, CRC-32 of the ids) for every ``size`` tokens."""
        ids = memoryview(self.encode(text) + end_id.to_bytes(4, "little"))
        step = size * 4
        return [
            (doc_id, k, k * size, len(part) // 4, zlib.crc32(part))
            for k, part in enumerate(ids[a : a + step] for a in range(0, len(ids), step))
        ]
