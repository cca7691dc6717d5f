"""How the tokens of two vocabularies lie over each other in the same texts.

Both tokenizers run over the whole text. Where a token of each ends at the same byte, and the next one begins with a space
in both, the text is cut into windows. A window's alignment depends on its token ids alone, so windows are remembered by
their ids, and equal ones in a block are aligned once.

Texts are handled in blocks. A block has a dictionary of its linked id pairs with the number of its documents that hold
each. These add up over the corpus and come back to the block, whose documents then sum up their own links.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.blocks import BLOCK_BYTES, entries, numbered_blocks, each_block
from wayline.llm.scratch import written
from wayline.llm.textscan import lists, slices

AT_ONCE = 256
REMEMBERED = 300_000
# before a space that follows anything else: neither vocabulary has a token across it
WORD_START = re.compile(r"(?<=[^\s᠎])(?= )")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones themselves, the others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Token ids and token bytes of a byte-level vocabulary (A) and a piece vocabulary (B)."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in tokens]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.digits = np.array([str(i) for i in range(max(len(tokens), len(names)))], dtype=object)
        if any("▁" in p.lstrip("▁") for p in names):
            raise ValueError("a piece reaches over a space")
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.a_bytes, self.b_bytes = (np.array(x, dtype=object) for x in (self.a_bytes, self.b_bytes))
        self.a_space, self.b_space = (np.array([t[:1] == b" " for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.a_words: dict[str, bytes] = {}
        self.b_words: dict[str, bytes] = {}

    def _a_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _b_ids(self, texts: list[str]) -> list[list[int]]:
        # the library puts the first space there itself, but not before nothing
        return [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]

    def _word_ids(self, words: list[str], encode: Callable[[list[str]], list[list[int]]], size: np.ndarray) -> list[bytes]:
        """Ids of each word, many words at a time. Where the tokens do not end with the words, each word goes by itself."""
        groups, out = [words[i : i + AT_ONCE] for i in range(0, len(words), AT_ONCE)], []
        for group, ids in zip(groups, encode(["".join(g) for g in groups])):
            ends, word_ends = np.cumsum(size[ids]), np.cumsum([len(w.encode()) for w in group])
            last = np.searchsorted(ends, word_ends)
            if any(w[-1].isspace() for w in group) or last[-1] != len(ends) - 1 or (ends[last] != word_ends).any():
                out += [array("I", x).tobytes() for x in encode(group)]
            else:
                raw, cuts = array("I", ids).tobytes(), (4 * last + 4).tolist()
                out += [raw[x:y] for x, y in zip([0, *cuts], cuts)]
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and the text in both vocabularies. Each distinct word goes through the libraries once."""
        cut = [WORD_START.split(" " + t) if t else [] for t in texts]
        if len(self.a_words) > REMEMBERED:
            self.a_words.clear()
            self.b_words.clear()
        new = list(set().union(*cut).difference(self.a_words))
        self.a_words.update(zip(new, self._word_ids(new, self._a_ids, self.a_size)))
        self.b_words.update(zip(new, self._word_ids(new, self._b_ids, self.b_size)))
        return [(b"".join(map(self.a_words.__getitem__, words)), b"".join(map(self.b_words.__getitem__, words))) for words in cut]

    def exact(self, texts: list[str], ids: list[tuple[bytes, bytes]]) -> list[tuple[bytes, bytes]]:
        """No ids for texts whose tokens do not give back their bytes."""
        right = np.ones(len(texts), dtype=bool)
        for k, parts in enumerate((self.a_bytes, self.b_bytes)):
            for i, (t, x) in enumerate(zip(texts, ids)):
                right[i] &= b"".join(parts[np.frombuffer(x[k], dtype="<u4")].tolist()) == (" " + t if t else t).encode()
        return [x if r else (b"", b"") for x, r in zip(ids, right)]

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin among the tokens of both, which cover the same bytes; the last entries are the ends."""
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        out = []
        for ids, ends, others, space in ((a, a_ends, b_ends, self.a_space), (b, b_ends, a_ends, self.b_space)):
            shared = np.zeros(int(ends[-1]) + 1, dtype=bool)
            shared[others] = True
            out.append(np.concatenate([[0], np.flatnonzero(shared[ends] & np.append(space[ids[1:]], True)) + 1]))
        return out[0], out[1]


    def align(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray) -> Alignments:
        """Many windows at once, with ``n_a`` tokens of A each. A window's tokens cover the same bytes in both vocabularies."""
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        window_ends = a_ends[np.cumsum(n_a) - 1]
        in_a, in_b = (np.zeros(int(a_ends[-1]) + 1, dtype=bool) for _ in range(2))
        in_a[a_ends], in_b[b_ends] = True, True
        # between two neighbouring ends lies one token of each, and these are linked
        ends, shared = np.flatnonzero(in_a | in_b), np.flatnonzero(in_a & in_b)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        per_window = lambda x: np.diff(np.searchsorted(x, window_ends, side="right"), prepend=0)

        # every token's place in the text of the groups, and the character after it
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_before, b_before = (np.searchsorted(x, shared, side="right") for x in (a_ends, b_ends))
        text = np.full(2 * (len(a) + len(b)), ",", dtype=object)
        a_at = 2 * (np.arange(len(a)) + np.append(0, b_before)[a_group])
        b_at = 2 * (np.arange(len(b)) + a_before[b_group])
        text[a_at], text[b_at] = self.digits[a], self.digits[b]
        text[a_at[in_b[a_ends]] + 1], text[b_at[in_a[b_ends]] + 1] = "|", ";"
        text[b_at[np.searchsorted(b_ends, window_ends)] + 1] = "\n"
        return Alignments("".join(text.tolist()).split("\n")[:-1], per_window(shared), per_window(ends), links)


@dataclass
class Alignments:
    """Of each window: its groups as text, their number, and the number of its links; then all links, A's id in the upper 32 bits."""

    names: list[str]
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray


@lru_cache(maxsize=1)
def vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts`` and have ``counts`` entries."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


BLOCK = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, n_windows array<long>, "
         "windows binary, window_links array<long>, links binary, pair array<long>, n_docs array<long>")


def _aligned_block(v: Vocabularies, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """One row: the documents' own figures, their windows, the links of each distinct window, and the dictionary of pairs."""
    encoded = [x for i in range(0, len(texts), AT_ONCE) for x in v.exact(texts[i : i + AT_ONCE], v.encode(texts[i : i + AT_ONCE]))]
    n_a, n_b = (np.array([len(e[k]) // 4 for e in encoded], dtype=np.int64) for k in (0, 1))
    a, b = (b"".join([e[k] for e in encoded]) for k in (0, 1))
    del encoded
    windows, per_text = np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    found = Alignments([], *(np.zeros(0, dtype=np.int64) for _ in range(3)))
    if a:
        a_ids, b_ids = (np.frombuffer(x, dtype="<u4").astype(np.int64) for x in (a, b))
        a_cuts, b_cuts = v.cut(a_ids, b_ids)
        per_text = np.searchsorted(a_cuts, np.concatenate([[0], np.cumsum(n_a)]))
        numbers: dict[bytes, int] = {}  # by the ids of both, with a mark between them that is no id
        p, q = (4 * a_cuts).tolist(), (4 * b_cuts).tolist()
        windows = np.array([numbers.setdefault(b"%b\xff\xff\xff\xff%b" % (a[w:x], b[y:z]), len(numbers)) for w, x, y, z in zip(p, p[1:], q, q[1:])], dtype=np.int32)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(windows), prepend=-1))
        a_sizes, b_sizes = np.diff(a_cuts)[first], np.diff(b_cuts)[first]
        found = v.align(a_ids[_spread(a_cuts[first], a_sizes)], b_ids[_spread(b_cuts[first], b_sizes)], a_sizes)
    names, sizes = found.names, found.n_links
    pairs, links = np.unique(found.links, return_inverse=True)

    doc = np.repeat(np.arange(len(texts)), np.diff(per_text))
    held = _distinct(doc << 32 | windows)  # each window once for a document, then each of its pairs once
    which = held & 0xFFFFFFFF
    held = _distinct(np.repeat(held >> 32, sizes[which]) << 32 | links[_spread((np.cumsum(sizes) - sizes)[which], sizes[which])])
    n_docs = np.bincount(held & 0xFFFFFFFF, minlength=len(pairs))

    n_groups = np.bincount(doc, found.n_groups[windows], len(texts))
    n_links = np.bincount(doc, sizes[windows], len(texts))
    listed = windows.tolist()
    digests = [hashlib.sha256(";".join([names[w] for w in listed[x:y]]).encode()).hexdigest() if x < y else "" for x, y in zip(per_text[:-1].tolist(), per_text[1:].tolist())]
    one = lambda x: lists(np.asarray(x).astype(np.int64), np.array([len(x)]), pa.int64())
    columns = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), doc_ids), one(n_a), one(n_b), one(n_groups), one(n_links), pa.array([digests], pa.list_(pa.string())),
               one(np.diff(per_text)), pa.array([windows.tobytes()]), one(sizes), pa.array([links.astype(np.int32).tobytes()]), one(pairs), one(n_docs)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCK.split(", ")])


def _summed(block: pa.Table, found: pa.Table) -> pa.Table:
    """Each document's links that are their A token's best, and the counts of all its links."""
    figures = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    value = lambda c: block.column(c).combine_chunks()[0].values
    places = lambda c: np.frombuffer(block.column(c)[0].as_py(), dtype=np.int32)
    before = lambda x: np.concatenate([[0], np.cumsum(x)]).astype(np.int64)
    ends, per_doc = before(value("window_links").to_numpy()), before(value("n_windows").to_numpy())
    found, sums = found.sort_by("at"), []  # every pair of the block, in its dictionary's order
    for c in ("best", "total"):
        of_pair = found.column(c).to_numpy().astype(np.int64)
        of_window = np.diff(before(of_pair[places("links")])[ends])
        sums.append(pa.array(np.diff(before(of_window[places("windows")])[per_doc])))
    return pa.Table.from_arrays([*(value(c) for c in figures), *sums], [*figures, "n_best", "count_sum"])


def _alignment_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(byte_level, pieces)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for part in slices(texts, BLOCK_BYTES):
                yield _aligned_block(v, batch.column("doc_id").slice(part.first, len(part)), texts.slice(part.first, len(part)).to_pylist())

    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, BLOCK)
    return numbered_blocks(blocks, "alignments")


def _pair_totals(blocks: DataFrame) -> DataFrame:
    """pair, total (documents that hold it linked) and best: no pair with the same A token is in more."""
    totals = written(entries(blocks, "pair", "n_docs").groupBy("pair").agg(F.sum("n_docs").alias("total")).withColumn("a", F.shiftright("pair", 32)), "pairs")
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    return totals.join(highest, "a").select("a", "pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def token_links(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """a_id, b_id, n_docs and best: how many documents have tokens a_id and b_id over the same bytes.

    ``best`` marks the b_ids found over an a_id most often. This is the table that maps one vocabulary to the other.
    """
    return _pair_totals(_alignment_blocks(docs, byte_level, pieces)).select(
        F.col("a").cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), F.col("total").alias("n_docs"), "best")


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum of every document.

    Both vocabularies encode the text with a space before it; special tokens in texts are plain text. Groups are the
    tokens between neighbouring bytes at which both have an end; links are pairs of tokens that share a byte. ``n_best``
    counts the links that are among their A token's most frequent, ``count_sum`` adds up how many documents have each link.

    Null and empty texts, and texts whose tokens do not give back their bytes, have no tokens: all figures are 0 and the
    digest is empty. Repeated rows count each time, further columns are left out, and an empty table gives an empty result.
    """
    blocks = _alignment_blocks(docs, byte_level, pieces)
    found = entries(blocks, "pair").join(_pair_totals(blocks), "pair").select("block", "at", "best", "total")
    return each_block(blocks.drop("pair", "n_docs"), found, _summed,
                      "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
