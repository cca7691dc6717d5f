"""Token counts from a finite-state form of a byte-pair vocabulary, without building any tokens.

The merge rules become a deterministic transducer over the bytes of a word. Each transition carries the change in the
number of tokens that the bytes so far would give, so a word's count is the sum along its path. States and transitions
are compiled when a text first needs them.

White space resets the transducer. A chunk of text cut anywhere therefore acts on every entry state in the same way but
for the bytes before its first white space. Its state map is that head, the count of the whole words, and the unfinished
tail. Maps of neighbouring chunks compose associatively, in a tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.encoding import Encoder, text_bytes

CHUNK_BYTES = 64 << 10
REMEMBERED = 1_000_000
LETTERS = re.compile(rb"[a-z]+")

# head, tokens of the whole words, tail; a chunk without white space is all head and has no tail
ChunkMap = tuple[bytes, int, bytes | None]


class WordTransducer:
    """Counts the tokens of one word, given in the vocabulary's own byte alphabet.

    A state keeps the longest end of the input that can still grow into a token and, for each position in it, the last
    token and the count up to there. The last token of any input is the only one that its left neighbour, the last
    token of the input before it, leaves unmerged.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str):
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.word_end = word_end
        self.inner = {t for t in vocabulary if not t.endswith(word_end)}
        self.final = {t.removesuffix(word_end) for t in vocabulary if t.endswith(word_end)}
        self.growing = {t[:k] for t in self.inner for k in range(len(t))} | {t[:k] for t in self.final for k in range(len(t) + 1)}
        self.separate: dict[tuple[str | None, str, bool], bool] = {}
        self.number: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.ends: list[int | None] = []
        self._state("", (None,), (0,))

    def _state(self, tail: str, last: tuple, counts: tuple) -> int:
        key = (tail, last, counts)
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            self.ends.append(None)
        return self.number[key]

    def _stay_apart(self, left: str | None, token: str, ends: bool) -> bool:
        """Whether the merge rules turn the characters of both into just these two tokens."""
        key = (left, token, ends)
        if key not in self.separate:
            parts = [*(left or ""), *token]
            whole = token + self.word_end * ends
            parts[-1] += self.word_end * ends
            while len(parts) > 1:
                rank, i = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:])))
                if rank == len(self.rank):
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.separate[key] = parts == ([whole] if left is None else [left, whole])
        return self.separate[key]

    def _last_token(self, text: str, last: tuple, tokens: set[str], ends: bool) -> int:
        """Where the last token of the input begins in ``text``."""
        return next(k for k in range(len(text)) if text[k:] in tokens and self._stay_apart(last[k], text[k:], ends))

    def _move(self, state: int, char: str) -> tuple[int, int]:
        tail, last, counts = self.states[state]
        text = tail + char
        k = self._last_token(text, last, self.inner, False)
        change = counts[k] + 1
        last, counts = (*last, text[k:]), (*counts, change)
        cut = next(i for i in range(len(text) + 1) if text[i:] in self.growing)
        self.moves[state][char] = to = self._state(text[cut:], last[cut:], tuple(c - change for c in counts[cut:])), change
        return to

    def _end(self, state: int) -> int:
        tail, last, counts = self.states[state]
        self.ends[state] = change = counts[self._last_token(tail, last, self.final, True)] + 1
        return change

    def count(self, word: str) -> int:
        state, total, moves = 0, 0, self.moves
        for char in word:
            state, change = moves[state].get(char) or self._move(state, char)
            total += change
        end = self.ends[state]
        return total + (self._end(state) if end is None else end)


class Counter:
    """Token counts of texts; distinct words are remembered, up to ``REMEMBERED`` at a time."""

    def __init__(self, path: str):
        encoder = Encoder(path)
        self.library = encoder.library
        model = json.loads(self.library.to_str())["model"]
        if not encoder.by_word or model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("needs a byte-pair vocabulary that marks word ends and drops white space")
        self.transducer = WordTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.known: dict[bytes, int] = {b"": 0}

    def _word(self, word: bytes) -> int:
        if LETTERS.fullmatch(word):
            return self.transducer.count(word.decode())
        text = word.decode()
        if "<|" in text:  # the library may find special tokens here
            return len(self.library.encode(text, add_special_tokens=False).ids)
        parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return sum(self.transducer.count(p) for p, _ in parts)

    def _words(self, words: list[bytes]) -> int:
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
                known[b""] = 0
            for w in set(words).difference(known):
                known[w] = self._word(w)
            return sum(map(known.__getitem__, words))

    def _joined(self, word: bytes) -> int:
        """Tokens of a word put together from neighbouring chunks."""
        return self._words([word if b"<|" in word else word.lower()])

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        words = (chunk if b"<|" in chunk else chunk.lower()).split()
        if len(words) == 1 and len(words[0]) == len(chunk):
            return chunk, 0, None
        # head and tail keep their case, as a special token may lie over the cut
        head = b"" if not chunk or chunk[:1].isspace() else chunk[: len(words.pop(0))]
        tail = b"" if not words or chunk[-1:].isspace() else chunk[len(chunk) - len(words.pop()) :]
        return head, self._words(words), tail

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The state map of two neighbouring chunks."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._joined(a[2] + b[0]) + b[1], b[2]

    def count(self, text: bytes) -> int:
        maps = [self.chunk_map(text[i : i + CHUNK_BYTES]) for i in range(0, len(text) or 1, CHUNK_BYTES)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return inner + self._joined(head) + self._joined(tail or b"")


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text.

    A null or empty text has no bytes and no tokens. Repeated rows are counted one by one, further columns are left
    out, and an empty table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer).count
        for batch in batches:
            sizes = [(len(t), tokens(t)) for texts in text_bytes(batch.column("text")) for t in texts]
            n_bytes, n_tokens = zip(*sizes) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
