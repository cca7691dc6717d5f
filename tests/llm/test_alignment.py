"""Token alignment against all overlapping pairs, each text encoded whole by the libraries. The texts are made up."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayline.llm.alignment import align_documents, byte_alphabet, token_links

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, n_a string, pair int"


def token_spans(text):
    """Ids with their first and last byte in a space and the text, or two empty lists."""
    a, b, alphabet = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES), byte_alphabet()
    a.encode_special_tokens = True
    whole, out = (" " + text).encode(), []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in b_ids)]
    for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
        at, spans = 0, []
        for i, part in zip(ids, parts):
            spans.append((i, at, at + len(part)))
            at += len(part)
        out.append(spans)
    return out if text and b"".join(a_bytes) == b"".join(b_bytes) == whole else [[], []]


def made_up_texts():
    rng = random.Random(8)
    words = ["hello", "the", "Straße", "antidisestablishment", "日本語", "é", "12.5", "x" * 40, "it's", "<|endoftext|>", "</s>", "ﬁn", "½", "🙂", "a　b", "naïve", "-"]
    gaps = [" ", " ", " ", " ", "  ", "   ", "\n", "\n\n ", " \n", "\t", " ", "　 ", "　  ", "\r\n", ""]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "  ", "\n", "has ▁ in it", "\x00 nul", *texts, *texts[:5], " ".join(texts) * 20]


def test_alignments_equal_all_overlaps(spark):
    texts = made_up_texts()
    links, rows, held = {}, {}, Counter()
    for i, t in enumerate(texts):
        a, b = token_spans(t or "")
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in x if p <= s and e <= q) for p, q in zip([0, *shared], shared) for x in (a, b)] if len(a) < 2000 else None
        links[i], k = [], 0
        for x, s, e in a:
            while k and b[k][1] > s:
                k -= 1
            while k < len(b) and b[k][1] < e:
                if b[k][2] > s:
                    links[i].append((x, b[k][0]))
                k += 1
            k = min(k, len(b) - 1)
        held.update(set(links[i]))
        digest = None if groups is None else hashlib.sha256(";".join(map("|".join, zip(groups[::2], groups[1::2]))).encode()).hexdigest() if groups else ""
        rows[i] = [len(a), len(b), len(shared), len(links[i]), digest]
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in align_documents(docs, BYTE_LEVEL, PIECES).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, n_groups, n_links, digest) in rows.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, n_links), texts[i]
        assert digest is None or r.groups_sha256 == digest
        assert (r.n_best, r.count_sum) == (sum(held[x] == best[x[0]] for x in links[i]), sum(held[x] for x in links[i]))
    assert {(r.a_id, r.b_id): (r.n_docs, r.best) for r in token_links(docs, BYTE_LEVEL, PIECES).collect()} == {x: (n, n == best[x[0]]) for x, n in held.items()}


def test_tables_without_tokens(spark):
    assert align_documents(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES).count() == 0
    rows = align_documents(spark.createDataFrame([(None, None, None, None), (1, "", None, 1)], SCHEMA), BYTE_LEVEL, PIECES).collect()
    assert sorted((r.doc_id is None, r.n_a, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows) == [(False, 0, 0, "", 0, 0), (True, 0, 0, "", 0, 0)]
