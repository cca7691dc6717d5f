"""The corpus operators against brute force, on small texts that the tests make up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayline.llm import licenses
from wayline.llm.decontamination import mark_benchmark_words
from wayline.llm.encoding import Encoder
from wayline.llm.licenses import scan_licenses
from wayline.llm.line_dedup import remove_repeated_lines
from wayline.llm.near_duplicates import family_groups, near_duplicate_classes
from wayline.llm.packing import _step, best_fit, empty_bins, pack_documents
from wayline.llm.quality import judge_documents
from wayline.llm.repeats import remove_repeats
from wayline.llm.sharding import assign_shards
from wayline.llm.token_counts import Counter as TokenCounter
from wayline.llm.token_counts import count_tokens
from wayline.llm.token_files import read_token_files, token_index, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, extra int"
OPERATORS = {
    "sharding": assign_shards, "near duplicates": near_duplicate_classes, "repeats": remove_repeats, "quality": judge_documents,
    "line dedup": remove_repeated_lines, "packing": lambda d: pack_documents(d, VOCABULARY), "token counts": lambda d: count_tokens(d, VOCABULARY),
    "decontamination": lambda d: mark_benchmark_words(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "licenses": lambda d: scan_licenses(d.withColumn("path", F.concat(F.lit("a/"), "doc_id"))),
}


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))
    base = [text(n) for n in (3, 5, 30, 80, 200, 400, 900)]
    edited = []
    for t in base[2:]:
        for share in (0.01, 0.03, 0.1):
            edited.append(" ".join(w if rng.random() > share else "new" + w for w in t.split(" ")))
    passage = text(120)
    shared = [text(40) + passage + text(40) for _ in range(4)]
    return [None, "", " \n ", "one", *base, *edited, *base[3:5], *shared, "İΣ Ǆ it's <|endoftext|> 12.5 ...,, á 日本", "x" * 3000, "ab" * 1500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], "s", 1, "clash", 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def bytes_of(docs):
    return {r.doc_id: (r.text or "") for r in docs.collect()}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_or_null_ids(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.union(docs.where("doc_id in (0, 9)")).union(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    assert OPERATORS[name](odd).count() >= docs.count()


def test_token_files_hold_the_library_s_ids_in_order(spark, docs, tmp_path):
    encode = Encoder(VOCABULARY).library.encode
    write_token_files(docs, str(tmp_path / "ids"), VOCABULARY)
    found = {r.doc_id: r for r in token_index(spark, str(tmp_path / "ids")).collect()}
    stored = {r.doc_id: r.input_ids for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc_id, text in sorted(bytes_of(docs).items()):
        ids = [*encode(text, add_special_tokens=False).ids, 1]
        assert stored[doc_id] == ids
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert found[doc_id].ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_counted_tokens_equal_the_library_s_wherever_chunks_are_cut(docs, monkeypatch):
    encode = Encoder(VOCABULARY).library.encode
    expected = {i: len(encode(t, add_special_tokens=False).ids) for i, t in bytes_of(docs).items()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, VOCABULARY).collect()} == expected
    monkeypatch.setattr("wayline.llm.token_counts.CHUNK_BYTES", 7)
    counter = TokenCounter(VOCABULARY)
    assert {i: counter.count(t.encode()) for i, t in bytes_of(docs).items()} == expected
    for text in ("A b<|EndOfText|>C <|startoftext|> d", "x <|ENDOFTEXT|> <| |> <", "<|endoftext|><|STARTOFTEXT|>"):
        for size in range(1, 30):
            monkeypatch.setattr("wayline.llm.token_counts.CHUNK_BYTES", size)
            assert counter.count(text.encode()) == len(encode(text, add_special_tokens=False).ids)


def test_packing_fills_sequences_without_gaps_and_keeps_every_piece(docs):
    rows = pack_documents(docs, VOCABULARY, capacity=512).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(int)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id] += r.length
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    encode = Encoder(VOCABULARY).library.encode
    assert by_doc == {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, t in bytes_of(docs).items()}


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = [6, 6, 5, 5, 4, 4]  # 30 in bins of 10: three will do
    assert len(empty_bins([[0, 4], [1, 5], [2], [3]], lengths, 10)) == 3
    poor = [[2, 4], [3, 5], [0], [1]]  # fills of 9, 9, 6 and 6
    packed = empty_bins(poor, lengths, 10)
    assert sorted(i for b in packed for i in b) == list(range(6)) and len(packed) == 3
    assert len(best_fit(lengths, 10)) >= 3


def test_the_best_exchange_is_found_among_all_items():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 60) for _ in range(50)]
        giver, taker, room = list(range(40)), list(range(40, 50)), rng.randint(1, 12)
        offers = [[i] for i in giver] + [[i, j] for i in giver for j in giver if i < j]
        gains = [sum(lengths[i] for i in o) - back for o in offers for back in [lengths[t] for t in taker] + [0] * (len(o) == 1)]
        given, returned = _step(giver, taker, lengths, room) or ([], [])
        assert sum(lengths[i] for i in given) - sum(lengths[i] for i in returned) == max([g for g in gains if g <= room] + [0])


def test_shards_are_even_and_slots_gapless(docs):
    shards = defaultdict(list)
    for r in assign_shards(docs, shards=5).collect():
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 2000  # a modulus would move 3,555


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t in bytes_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_a_large_family_is_compared_in_parts_that_cover_every_link(spark):
    rng = random.Random(4)
    sizes = {i: rng.choice([4, 5, 8, 10, 100, 125, rng.randint(1, 3000)]) for i in range(300)}
    rows = [(0 if i < 280 else 1, i, n) for i, n in sizes.items()]
    groups = defaultdict(set)
    for r in family_groups(spark.createDataFrame(rows, "root long, first long, size long"), 80, block=20_000).collect():
        groups[r.group].add(r.first)
    together = {(a, b) for members in groups.values() for a in members for b in members}
    assert all((a, b) in together for a in range(280) for b in range(280) if 100 * min(sizes[a], sizes[b]) >= 80 * max(sizes[a], sizes[b]))
    assert set(range(280, 300)) in groups.values()  # a small family stays whole
    assert max(sum(sizes[i] for i in g) for g in groups.values()) < 60_000


def test_repeats_match_all_windows(docs):
    texts = {i: t.encode() for i, t in bytes_of(docs).items()}
    seen = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    for r in remove_repeats(docs).collect():
        text = texts[r.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        left = bytes(c for c, g in zip(text, gone) if not g)
        assert r.text == left.decode(errors="ignore")
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())


def test_benchmark_words_match_all_windows(spark, docs):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words_of = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
    texts = bytes_of(docs)
    items = {"long": " ".join(words_of(texts[8])[20:60]), "short": " ".join(words_of(texts[9])[5:9]), "empty": "", "absent": "q w e r t y u i o p a s d f g"}
    windows = defaultdict(set)
    for item, t in items.items():
        w = words_of(t)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    for r in mark_benchmark_words(docs, spark.createDataFrame(list(items.items()), "item_id string, text string")).collect():
        w, hit, found = words_of(texts[r.doc_id]), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert (r.n_words, r.n_hit, r.item_ids, r.extra) == (len(w), len(hit), sorted(found), 7)


def test_only_the_first_of_repeated_lines_stays(spark):
    lines = "a\nb\n\nc\nd"
    docs = spark.createDataFrame([(1, lines), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (4, None), (5, lines)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert kept == {1: lines, 2: "x\ny", 3: "a\nb", 4: None, 5: ""}


def test_noise_is_rejected_and_sound_text_kept(spark):
    rng = random.Random(1)
    words = ["the", "river", "stone", "under", "morning", "light", "over", "garden", "winter", "walks", "slowly", "through"]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(200)] + [" ".join("".join(rng.choices("qxzjkv#$", k=6)) for _ in range(120)), "too short", "the same words again and again " * 30]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_documents(docs).collect() if not r.kept} == {200, 201, 202}


def test_files_inherit_the_nearest_licence(spark):
    files = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."), (3, "r/a/b/f.py", "code"),
             (4, "r/g.py", "code"), (5, "r/a/h.py", "This work is licensed under the GNU General Public License, version 3."), (6, "q/f.py", "the code"), (7, None, None)]
    found = {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "r/a"), 4: ("MIT", "r"), 5: ("GPL-3.0", None), 6: (None, None), 7: (None, None)}


@pytest.mark.parametrize("notice, license", [
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-NC 3.0", None),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"), ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999", "LGPL-2.1"), ("MIT License\n\nCopyright (c) 2020 A. Person", "MIT"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "MIT"),
    ("Apache License\nVersion 2.0, January 2004", "Apache-2.0"), ("ISC License", "ISC"), ("The licence of the driver was taken away", None),
    ("# it under the terms of the GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or", "AGPL-3.0")])
def test_notices_are_named_with_version_and_variant(spark, notice, license):
    others = [(i, f"p/{i}", "the of and in is free software license version work under to any this") for i in range(1, 30)]
    found = scan_licenses(spark.createDataFrame([(0, "a/f", f"text before\n{notice}\ntext after"), *others], "doc_id long, path string, text string"))
    assert found.where("doc_id = 0").first().license == license


def test_only_lines_that_can_be_notices_are_counted_by_word(spark, monkeypatch):
    counted = {}
    monkeypatch.setattr(licenses, "written", lambda table, name: counted.update({name: table.select("doc_id").distinct().collect()}) or table)
    prose = "they watched the eclipse from a quiet mountain village late last winter"
    files = [(0, "a/f", "Released under the MIT License."), (1, "b/f", prose), *((i, f"b/{i}", "some other text") for i in range(2, 30)), (30, "c", None)]
    found = scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).where("license is not null").collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT")] and counted["notice-terms"] == [(0,)]


def sound_texts(n, seed=1):
    rng = random.Random(seed)
    words = ["the", "river", "stone", "under", "morning", "light", "over", "garden", "winter", "walks", "slowly", "through"]
    return [" ".join(rng.choices(words, k=120)) for _ in range(n)]


def test_copies_and_small_languages_do_not_narrow_the_quality_band(spark):
    texts = sound_texts(187)
    rows = [(i, t, "en") for i, t in enumerate([texts[0]] * 260 + texts[1:])] + [(1000 + i, t, "xx") for i, t in enumerate(sound_texts(2, 2))]
    rejected = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("not kept").collect()
    assert len(rejected) <= 4 and all(260 <= r.doc_id < 1000 for r in rejected)


def test_labelled_noise_is_mostly_rejected_and_good_text_kept(spark, tables):
    labels = spark.read.parquet(tables("sf0.1") + "/labels.parquet")
    judged = judge_documents(spark.read.parquet(tables("sf0.1") + "/documents.parquet")).join(labels, "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] < 0.3 and shares[1] > 0.985


def test_text_measures_match_a_plain_count(spark, docs):
    texts = bytes_of(docs)
    for r in judge_documents(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_shards_carry_size_and_checksum(docs):
    texts = bytes_of(docs)
    for r in assign_shards(docs).collect():
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
