"""The stages of the corpus pipeline on small tables that the tests make up, with nulls, copies, repeated ids and no rows."""

import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline as pipeline
from wayline.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("the river stone under morning light over garden winter walks slowly through".split()) + str(rng.randint(0, 30)) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("tables"))
    items = [("q1", " ".join(words(40, 99))), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_an_empty_table_stays_empty(spark, folder, name, stage):
    docs = table(spark, [(1, "a")]).limit(0)
    out = stage(spark, docs, folder)
    assert out.count() == 0 and (name == "packing" or out.columns == docs.columns)


def test_quality_rules_drop_short_and_repetitive_texts(spark, folder):
    sound = [(i, " ".join(words(100, i))) for i in range(20)]
    docs = table(spark, [*sound, sound[0], (50, None), (51, ""), (52, "too short"), (53, "one two three four " * 20), (None, sound[3][1])])
    kept = [r.doc_id for r in pipeline.quality_rules(spark, docs, folder).collect()]
    assert sorted(kept, key=lambda i: (i is None, i or 0)) == [0, *range(20), None]


def test_near_copies_leave_the_smallest_id(spark, folder):
    text = words(200, 1)
    docs = table(spark, [(7, " ".join(text)), (3, " ".join([*text[:-1], "new"])), (9, " ".join(text)), (4, " ".join(words(200, 2))), (5, None), (6, "")])
    assert sorted(r.doc_id for r in pipeline.near_duplicates(spark, docs, folder).collect()) == [3, 4, 5, 6]


def test_documents_with_benchmark_text_go(spark, folder):
    item = " ".join(words(40, 99))
    docs = table(spark, [(1, " ".join(words(60, 5)) + " " + item), (2, " ".join(words(2000, 6)) + " " + item), (3, " ".join(words(60, 7))), (4, None)])
    assert sorted(r.doc_id for r in pipeline.decontamination(spark, docs, folder).collect()) == [2, 3, 4]


def test_repeated_lines_are_cut_and_lengths_follow(spark, folder):
    passage = "line one\nline two\nline three"
    docs = table(spark, [(1, passage + "\nfirst"), (2, "second\n" + passage), (3, passage), (4, None), (5, "")])
    out = {r.doc_id: (r.text, r.n_chars) for r in pipeline.line_dedup(spark, docs, folder).collect()}
    assert out == {1: (passage + "\nfirst", 34), 2: ("second", 6), 4: (None, 0), 5: ("", 0)}


def test_line_dedup_matches_a_plain_search(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["", " ", *"abcd"]) for _ in range(rng.randint(0, 14))) for _ in range(60)]
    first, later = {}, defaultdict(set)
    for i, text in enumerate(texts):
        full = [k for k, line in enumerate(text.split("\n")) if re.search(r"\S", line)]
        for at in range(len(full) - 2):
            window = tuple(text.split("\n")[k] for k in full[at : at + 3])
            if first.setdefault(window, (i, at)) != (i, at):
                later[i].update(full[at : at + 3])
    for r in remove_repeated_lines(table(spark, list(enumerate(texts))).repartition(4)).collect():
        lines = texts[r.doc_id].split("\n")
        left = [line for k, line in enumerate(lines) if k not in later[r.doc_id]]
        assert r.n_removed == len(later[r.doc_id])
        assert [x for x in r.text.split("\n") if x.strip()] == [x for x in left if x.strip()]


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    sound = [(i, " ".join(words(100, i))) for i in range(20)]
    table(spark, [*sound, (30, sound[4][1]), (31, None), (32, "short")]).write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in pipeline.run(spark, folder).collect()} == set(range(20))
