"""Quality rules: repetition within a text, and perplexity under a language model of the corpus itself.

The model is a modified Kneser-Ney model of word pairs, counted by Spark over all documents (``word_pairs``). Texts far less
likely than their language's others are noise. Repetitive filler is far more likely; but so are the pairs of words in near copies,
which are no filler. So that limit looks at the words by themselves, by how many different words each follows, which copies
do not change. Both limits follow the language's own spread: the median, plus or minus a multiple of the median absolute
deviation. Copies of a text count once, for these and for the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.scratch import written
from wayline.llm.textscan import LINE_BYTES, NOT_WHITE_SPACE, Slice, gram_starts, grams, mix, slices
from wayline.llm.word_pairs import RANGE_BYTES, UNITS, PairModel, Ranges, language_hashes, pair_costs, word_slots, word_table

SALTS = 16


def one_of_each(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (with doc_id and text_hash) without copies of a text, under other ids or the same.

    Only texts that have copies are looked up, in a table that is written first: while it is small, no text is shuffled. Each has
    ``SALTS`` rows in the table joined, so that its copies spread over as many tasks.
    """
    rows = texts.groupBy("text_hash", "doc_id").agg(F.count("*").alias("times"))
    copied = rows.groupBy("text_hash").agg(F.min(F.struct("doc_id", "times")).alias("first"), F.sum("times").alias("n")).where("n > 1")
    copied = written(copied.select("text_hash", F.col("first.doc_id").alias("first"), "first.times"), "copied-texts")
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    salted = texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS).cast("long")))
    found = salted.join(copied.withColumn("salt", salts), ["text_hash", "salt"], "left").where(F.col("times").isNull() | F.col("doc_id").eqNullSafe(F.col("first")))
    if not copied.where("times > 1").isEmpty():  # rows that are equal in both
        found = found.where(F.coalesce("times", F.lit(1)) == 1).unionByName(found.where("times > 1").dropDuplicates(["text_hash"]))
    return found.select(texts.columns)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


SYMBOL_MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CODE_POINTS = (np.arange(256) < 128) | (np.arange(256) >= 192)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(part: Slice) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbol characters, repeated lines, and words in repeated 8-word windows."""
    starts, ends = part.runs(NOT_WHITE_SPACE)
    words = part.per_text(starts)
    at, text = gram_starts(words, 8)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(at):
        again = at[_repeated(mix(grams(part.hashes(starts, ends), 8)[at] + text.astype(np.uint64)))]
        change[again] += 1
        change[again + 8] -= 1
    line_starts, line_ends = part.runs(LINE_BYTES)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    lines = part.per_text(line_starts)
    owner = np.repeat(np.arange(len(part)), np.diff(lines))
    _, first = np.unique(mix(part.hashes(line_starts, line_ends) + owner.astype(np.uint64)), return_index=True)
    return {
        "n_words": np.diff(words), "word_chars": _sums((CODE_POINTS & NOT_WHITE_SPACE)[part.data], part.bounds),
        "n_symbols": _sums(SYMBOL_MARKS[part.data], part.bounds), "n_dup_lines": np.diff(lines) - np.bincount(owner[first], minlength=len(part)),
        "n_repeat_words": _sums(np.cumsum(change[:-1]) > 0, words),
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, upper: float = 2.5, lower: float = 3.0, least_texts: int = 30, least_spread: float = 0.01, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """doc_id, the measures of ``text_statistics``, log_perplexity (a word), base_failed and kept, for every row.

    A text fails outright with fewer than ``min_words`` words or more than ``max_repeated`` of them in repeated
    windows. Of the others, those whose log perplexity is more than ``upper`` robust standard deviations above their
    language's median are rejected, and those whose single words are ``lower`` below it; the band is wider for texts shorter than
    the median length. A standard deviation is ``least_spread`` at least. A language with fewer than ``least_texts`` different
    texts that pass the first rules has no band, and keeps these. Null and empty texts have no words and fail. A null language is
    one of its own. Further columns are left out; repeated rows are judged one by one.
    """
    lang = F.coalesce("lang", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), F.xxhash64(lang, "text").alias("text_hash"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges, different = Ranges(size // RANGE_BYTES + 1), one_of_each(texts)
    model = docs.sparkSession.sparkContext.broadcast(PairModel(word_table(different, ranges)))
    costs = written(pair_costs(different, model, ranges), "text-costs")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = language_hashes(batch.column("lang")) if len(batch) else None
            for part in slices(batch.column("text")):
                n, measures = len(part), text_statistics(part)
                word, _, text = word_slots(part, langs[part.first : part.first + n])
                alone = np.bincount(text, model.value.word_costs(word), n) / np.maximum(measures["n_words"], 1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, n) for c in ("doc_id", "lang", "text_hash")),
                     *(pa.array(measures[m].astype(np.int64)) for m in MEASURES), pa.array(alone)],
                    ["doc_id", "lang", "text_hash", *MEASURES, "word_cost"])

    schema = "doc_id long, lang string, text_hash long, " + ", ".join(f"{m} long" for m in MEASURES) + ", word_cost double"
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    perplexity = F.coalesce(F.col("cost") / (UNITS * F.greatest("n_words", F.lit(1))), F.lit(0.0))
    scored = texts.mapInArrow(measure, schema).join(costs, "text_hash", "left").withColumn("log_perplexity", perplexity).drop("cost")
    scored = written(scored.withColumn("base_failed", failed), "quality-scores")

    # one row per language, so the tables below are small enough to broadcast
    def median(x) -> Column:
        return F.percentile_approx(x, 0.5, 10_000)

    def spread(x: str, middle: str) -> Column:
        return F.greatest(1.4826 * median(F.abs(F.col(x) - F.col(middle))), F.lit(least_spread))

    sound = scored.where(~F.col("base_failed")).dropDuplicates(["lang", "text_hash"])
    middle = sound.groupBy("lang").agg(median("log_perplexity").alias("middle"), median("word_cost").alias("word_middle"), median("word_chars").alias("typical"))
    band = sound.join(F.broadcast(middle), "lang").groupBy("lang", "middle", "word_middle", "typical").agg(
        spread("log_perplexity", "middle").alias("spread"), spread("word_cost", "word_middle").alias("word_spread"),
        F.count("*").alias("texts")).where(F.col("texts") >= least_texts)
    # the mean over a short text varies more, with the square root of its length
    slack = F.greatest(F.lit(1.0), F.sqrt(F.col("typical") / F.greatest("word_chars", F.lit(1))))
    near = ((F.col("log_perplexity") - F.col("middle") <= upper * slack * F.col("spread"))
            & (F.col("word_cost") - F.col("word_middle") >= -lower * slack * F.col("word_spread")))
    return (scored.join(F.broadcast(band), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .select("doc_id", *MEASURES, "log_perplexity", "base_failed", "kept"))
