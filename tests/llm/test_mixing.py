"""Mixing sources: targets against a plain loop, and what the mix takes. All texts are made up."""

import random
from collections import Counter, defaultdict

import pytest

from wayline.llm.mixing import mix_sources, repetitions

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def targets_by_hand(sizes, weights, total, limit):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left = dict.fromkeys(names, 0.0), total * sum(sizes.values())
    free = set(names)
    while left > 1e-6 and free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        left = 0.0
        for s in list(free):
            out[s] += share[s]
            if out[s] >= limit * sizes[s]:
                left += out[s] - limit * sizes[s]
                out[s] = limit * sizes[s]
                free.remove(s)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["b", "a", "é", "Z", None, "long", "empty", ""]
    made = [(i, " ".join(["wörd", "x\n"][i % 2] for _ in range(rng.randint(0, 80))), rng.choices(sources[:5], [900, 60, 30, 10, 5])[0], "clash", 9) for i in range(3000)]
    made += [(5000 + i, "w " * n, "long", "clash", 9) for i, n in enumerate([9000, 7000, 5000, 3000, 2000, 1000, 500, 200, 100, 50])]
    return [*made, (6000, None, "empty", None, None), (6001, " \t", "empty", "", 1), (6002, "one", "", "", 1), *made[:20]]


def test_sources_come_near_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = repetitions(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    expected = targets_by_hand(sizes, (5, 2, 1), 1.5, 2.0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= max(0.02 * target, 1), s
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    copies = defaultdict(int)
    for r in found:
        copies[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == {i: n for i, n in copies.items() if n}


def test_no_words_make_no_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert repetitions(docs.limit(0)).count() == 0
    assert [(r.target, r.copies) for r in repetitions(docs.where("source = 'empty'")).collect()] == [(0, 0), (0, 0)]
