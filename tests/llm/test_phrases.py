"""Collocations against a count of every phrase in the text, on texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wayline.llm import phrases
from wayline.llm.blocks import each_block
from wayline.llm.phrases import best_phrases, count_pairs, mine_phrases

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def counted_by_hand(rows, min_count, limit):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for m in range(1, 6):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[i : i + m] for q, b in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1) if b >= f[q[i : i + m]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "the", "straße", "új", "of", "a", "b", "ice", "cream", "x-y", "日本", "İ", "'s"]
    text = lambda n: "".join(rng.choice(["new york city hall", "a a a a", *words, *words]) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", " ! "]) for _ in range(n))
    made = [(i, text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None, "und"]), 1, "clash") for i in range(300)]
    return [*made, *made[:40], (None, None, "en", None, None), (1, "", None, 1, ""), (2, " .,\n", "fr", 1, ""), (3, text(4000), "en", 1, "long")]


def test_phrases_equal_a_full_count(spark, rows):
    expected = counted_by_hand(rows, 8, 50)
    found = best_phrases(mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=8), 50)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_a_table_without_words_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).count() == 0


def test_well_filled_tiles_and_sorted_pairs_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 40_000) % 60_000 for _ in range(2))
    results = []
    for limit in (500, 10**9):
        monkeypatch.setattr(phrases, "WELL_FILLED", limit)
        keys, n, place = count_pairs(left, right)
        assert (keys[place] == (left << 32 | right)).all() and n.sum() == len(left) and len(set(keys.tolist())) == len(keys)
        results.append(dict(zip(keys.tolist(), n.tolist())))
    assert results[0] == results[1]


def test_windows_of_very_frequent_words_are_spread_and_summed(spark, rows, monkeypatch):
    parts = []
    monkeypatch.setattr(phrases, "CROWDED", 200)
    monkeypatch.setattr(phrases, "each_block", lambda *args: parts.append(each_block(*args)) or parts[0])
    found = best_phrases(mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=8), 50)
    assert sorted(map(tuple, found.collect())) == counted_by_hand(rows, 8, 50)
    dealt = parts[0].select("part").distinct().toArrow().column("part").to_numpy()
    assert (dealt >= phrases.PARTS).sum() > 100 and (dealt < phrases.PARTS).sum() > 100
