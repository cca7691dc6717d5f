"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

REMEMBERED = 1_000_000
MARKS = b"!#$%&*,.:;?"


def _ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a Latin letter, and stays one in lower case."""
    if word[-1:] < b"\x80":
        return b"a" <= word[-1:] <= b"z"
    last = word.decode()[-1]
    return last < "\u0250" and last.isalpha() and last.lower().isalpha()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Many vocabularies drop white space, so no token reaches over it. Then each distinct word goes through the library
    once and is remembered, up to ``REMEMBERED`` words at a time. Other vocabularies encode each text as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        one = lambda s: self.library.encode(s, add_special_tokens=False).ids
        self.by_word = all(one(f"{s}Ab{s}b{s}") == one("ab") + one("b") for s in (" ", "\n", "\t", "\r", "\v", "\f", "  "))
        self.marks = MARKS if one("ab%%,") == one("ab") + one("%%,") else b""
        self.known: dict[bytes, bytes] = {}
        suffix = json.loads(self.library.to_str())["model"].get("end_of_word_suffix")
        self.ends_word = np.array([(self.library.id_to_token(i) or "").endswith(suffix) for i in range(self.library.get_vocab_size())]) if suffix else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes], at_once: int = 256) -> dict[bytes, bytes]:
        """Ids of each word. Words of letters alone go many at a time, as the last token of each is marked."""
        texts = [w.decode() for w in words]
        letters = [t for t in texts if t.isalpha()] if self.ends_word is not None else []
        ids = b"".join(self._ids([" ".join(letters[i : i + at_once]) for i in range(0, len(letters), at_once)]))
        ends = (4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, dtype="<u4")]) + 1)).tolist() if letters else []
        if len(ends) != len(letters):  # the library sees several words in what looks like one
            letters, ends = [], []
        found = {t: ids[a:b] for t, a, b in zip(letters, [0, *ends], ends)}
        others = [t for t in texts if t not in found]
        found.update(zip(others, self._ids(others)))
        return dict(zip(words, map(found.__getitem__, texts)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._ids([t.decode() for t in texts])
        # Special tokens are case-sensitive; elsewhere the vocabulary ignores the case of A-Z.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        # Marks after a letter are tokens of their own, so the word before them goes through the library once.
        ended = {w: len(stem) for w in new if (stem := w.rstrip(self.marks)) != w and _ends_in_letter(stem)}
        parts = {part for w, at in ended.items() for part in (w[:at], w[at:])}
        self.known.update(self._word_ids(list((new.difference(ended) | parts) - self.known.keys())))
        known = self.known
        for w, at in ended.items():
            known[w] = known[w[:at]] + known[w[at:]]
        return [b"".join(map(known.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and Python process, so that tasks share the remembered words."""
    return Encoder(path)


def text_bytes(texts: pa.Array, at_once: int = 512) -> list[list[bytes]]:
    """UTF-8 bytes of the texts (null: empty), in groups."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    return (values.slice(i, at_once).to_pylist() for i in range(0, len(values), at_once))
