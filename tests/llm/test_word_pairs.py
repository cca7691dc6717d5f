"""The word-pair model against a plain count, on texts that the tests make up."""

import math
import random
from collections import Counter

import pytest

from wayline.llm import quality
from wayline.llm.quality import judge_documents
from wayline.llm.word_pairs import SLOTS

SCHEMA = "doc_id long, text string, lang string"


def sentences(n, seed, words=400):
    """Texts in which each word has three that may come next."""
    rng = random.Random(seed)
    after = {w: [(7 * w + k) % words for k in (1, 2, 3)] for w in range(words)}
    out = []
    for _ in range(n):
        w, text = rng.randrange(words), []
        for _ in range(150):
            text.append(f"w{w}")
            w = rng.choice(after[w])
        out.append(text)
    return out


def discounts(counts):
    seen = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return [0] + [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0), most) for k, most in ((1, 0.95), (2, 1.9), (3, 2.9))]


def plain_perplexities(texts):
    """Mean cost of a word after the one before, without the text's own pairs; ``texts`` are lists of (language, word)."""
    pairs = [Counter(zip([(t[0][0], None), *t], t)) for t in texts]
    count = sum(pairs, Counter())
    total, rest, follows = Counter(), Counter(), Counter(w for _, w in count)
    off = discounts(count.values())
    for (v, _), n in count.items():
        total[v] += n
        rest[v] += off[min(n, 3)]
    fewer = discounts(follows.values())
    spare = sum(fewer[min(n, 3)] for n in follows.values()) / SLOTS
    alone = {w: (n - fewer[min(n, 3)] + spare) / len(count) for w, n in follows.items()}

    def cost(v, w, n):
        return -math.log((n - off[min(n, 3)] + rest[v] * alone[w]) / total[v])

    return [sum(n * cost(v, w, count[v, w] - n) for (v, w), n in p.items()) / len(t) for p, t in zip(pairs, texts)]


@pytest.mark.parametrize("range_bytes", [2_000, 1 << 30])
def test_perplexity_equals_a_plain_count(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(quality, "RANGE_BYTES", range_bytes)
    texts = [[(lang, w) for w in text] for lang, seed in (("en", 1), ("", 2)) for text in sentences(40, seed, 60)]
    rows = [(i, " ".join(w.upper() if i % 2 else w for _, w in t), t[0][0] or None) for i, t in enumerate(texts)]
    copies = [(100 + i, text, lang) for i, text, lang in rows[:5]] * 2 + rows[5:10] + [(None, text, lang) for _, text, lang in rows[10:15]] * 2
    judged = judge_documents(spark.createDataFrame([*rows, *copies, (200, "", "en"), (201, None, None)], SCHEMA).repartition(5))
    found = {r.doc_id: r.log_perplexity for r in judged.collect()}
    expected = plain_perplexities(texts)
    assert all(found[i] == pytest.approx(x, abs=0.01) for i, x in enumerate(expected))
    assert all(found[100 + i] == found[i] for i in range(5)) and found[200] == found[201] == 0


def test_known_words_in_senseless_order_are_rejected(spark):
    texts = sentences(200, 3)
    mixed = random.Random(4).sample(texts[0], len(texts[0]))
    rows = [(i, " ".join(t), "en") for i, t in enumerate([*texts, mixed])]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert max(judged, key=lambda r: r.log_perplexity).doc_id == 200
    rejected = {r.doc_id for r in judged if not r.kept}
    assert 200 in rejected and len(rejected) <= 6
