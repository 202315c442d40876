"""Groups spelling variants of a corpus's words.

Words one edit apart agree in their first or in their second half. Words that
share their first letters meet in one bucket, those that share their last
letters in another. There, an FM-index over the delimited words is searched:
one half of each word must match exactly, then the match is extended over the
other half, allowing one error. The index over words as written is searched
from their ends and the one over reversed words from their beginnings, so
either half can come first. Searches of all words advance together as arrays of
suffix-rank intervals.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled

_RUNS = re.compile("[a-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
#: Words that one index holds; larger buckets are searched in several.
INDEXED_WORDS = 20_000
_FOUND = "word string, n_near long, form_n long, form string"


def count_words(documents: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences in whole texts. Words are runs of
    letters up to U+00FF, A-Z lower-cased. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        pack = lambda: pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                # Bytes change the case of A-Z only.
                runs = _RUNS.findall((value.as_py() or "").encode().lower().decode())
                held.update(run for run in runs if len(run) >= min_length)
                if len(held) >= HELD_WORDS:
                    yield pack()
                    held.clear()
        yield pack()

    return (documents.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and where each word begins."""
    begins = np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64))
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), begins


class WordIndex:
    """FM-index over different words, each ended by a delimiter and read from
    its last character to its first, so that matches grow to the right."""

    def __init__(self, words: list[str]):
        text, begins = _characters([w[::-1] for w in words])
        word = np.repeat(np.arange(len(words)), np.diff(begins) + 1)
        size = len(word)
        delimiter = begins[1:] + np.arange(len(words))
        letters = np.zeros(size, np.int64)
        letters[np.delete(np.arange(size), delimiter)] = text
        # Delimiters sort before letters and by word, so comparisons end inside a word.
        rank = letters + len(words)
        rank[delimiter] = np.arange(len(words))
        rank, step = np.unique(rank, return_inverse=True)[1], 1
        while rank.max() < size - 1:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            rank, step = np.unique(rank * (size + 1) + after, return_inverse=True)[1], step * 2
        order = np.empty(size, np.int64)
        order[rank] = np.arange(size)
        self.before = letters[order - 1]  # the character before each suffix; 0 where a word begins
        self.before[order == 0] = 0
        self.word = word[order]
        self.whole = np.flatnonzero(self.before == 0)  # suffixes that are whole words
        self.n_words, self.width = len(words), size + 1
        by_letter = np.argsort(self.before, kind="stable")
        self.steps = self.before[by_letter] * self.width + by_letter
        self.letters = np.unique(self.before[self.before > 0])

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes once one more ``letter`` matches."""
        return np.searchsorted(self.steps, letter * self.width + low), np.searchsorted(self.steps, letter * self.width + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for every letter that follows inside an interval:
        taken from its rows if they are few, else tried from the alphabet."""
        size = high - low
        few = np.flatnonzero(size <= len(self.letters))
        which = np.repeat(few, size[few])
        row = np.arange(len(which)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[which]
        letter = self.before[row]
        pairs = np.unique(np.stack([which[letter > 0], letter[letter > 0]]), axis=1)
        many = np.flatnonzero(size > len(self.letters))
        return np.append(pairs[0], np.repeat(many, len(self.letters))), np.append(pairs[1], np.tile(self.letters, len(many)))

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, indexed word) for words one edit apart whose
        first ``exact`` characters agree."""
        text, begins = _characters(words)
        length, found = np.diff(begins), []
        query, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.n_words)
        nothing = np.zeros(0, np.int64)
        changed = (nothing,) * 4  # query, next character, interval: one error made
        at = 0
        while len(query) or len(changed[0]):
            # Matches that have used their error go on exactly, until a whole word is matched.
            q, place, a, b = changed
            done = place == length[q]
            row = np.searchsorted(self.whole, a[done])
            ends = row < np.searchsorted(self.whole, b[done])
            found.append((q[done][ends], self.word[self.whole[row[ends]]]))
            q, place, a, b = q[~done], place[~done], a[~done], b[~done]
            a, b = self.extend(a, b, text[begins[q] + place])
            changed = [x[a < b] for x in (q, place + 1, a, b)]
            if not len(query):
                continue
            open_ = exact[query] <= at
            spread, lo, hi = query[open_], low[open_], high[open_]
            which, letter = self.following(lo, hi)
            a, b = self.extend(lo[which], hi[which], letter)
            rest = length[spread] > at
            other = np.flatnonzero((a < b) & rest[which])
            other = other[letter[other] != text[begins[spread[which[other]]] + at]]
            more = a < b
            new = [(spread[which[more]], np.full(more.sum(), at), a[more], b[more]),  # a letter more
                   (spread[which[other]], np.full(len(other), at + 1), a[other], b[other]),  # another letter
                   (spread[rest], np.full(rest.sum(), at + 1), lo[rest], hi[rest])]  # a letter less
            changed = [np.concatenate(x) for x in zip(changed, *new)]
            left = length[query] > at
            query, low, high = query[left], low[left], high[left]
            low, high = self.extend(low, high, text[begins[query] + at])
            query, low, high, at = query[low < high], low[low < high], high[low < high], at + 1
        if not found:
            return nothing, nothing
        return tuple(np.unique(np.stack([np.concatenate(x) for x in zip(*found)]), axis=1))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of a bucket's words, in one of its indexes."""
    first = bool(rows["first"].iloc[0])
    asked, indexed = rows[rows["asks"]], rows[~rows["asks"]]
    turn = (lambda w: w) if first else (lambda w: w[::-1])
    words, others = [turn(w) for w in asked["word"]], [turn(w) for w in indexed["word"]]
    if not words or not others:
        return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
    half = np.array([len(w) // 2 if first else len(w) - len(w) // 2 for w in words])
    query, near = WordIndex(others).near(words, half)
    pairs = pd.DataFrame({"word": asked["word"].to_numpy()[query], "form": indexed["word"].to_numpy()[near],
                          "form_n": indexed["n"].to_numpy()[near]})
    if not first:  # pairs that agree in the first half are found by the other search
        pairs = pairs[np.array([a[:len(a) // 2] != b[:len(a) // 2] for a, b in zip(pairs["word"], pairs["form"])], bool)]
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    return pairs.groupby("word", as_index=False).agg(n_near=("form", "size"), form_n=("form_n", "first"), form=("form", "first"))


def near_words(words: DataFrame, min_length: int = 6, indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """For each word with others one edit away: ``word``, ``n_near`` and the
    most frequent of them, ``form`` with ``form_n`` (ties: first in code-point
    order). ``words`` has different ``word`` of at least ``min_length`` and ``n``."""
    shared = min_length // 2
    sides = F.explode(F.array(*(F.struct(F.lit(first).alias("first"), letters.alias("letters"))
                                for first, letters in ((True, F.substring("word", 1, shared)), (False, F.substring("word", -shared, shared))))))
    buckets = 1 + 2 * words.count() // indexed_words
    keyed = (words.select("word", "n", sides.alias("side"))
             .select("word", "n", "side.first", F.pmod(F.xxhash64("side.letters"), F.lit(buckets)).alias("bucket")))
    # One row for each bucket. A full bucket is cut into blocks; each block is searched in the index of each.
    sizes = keyed.groupBy("first", "bucket").agg(F.ceil(F.count("*") / (2 * indexed_words)).cast("int").alias("blocks"))
    blocked = keyed.join(F.broadcast(sizes), ["first", "bucket"]).withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    parts = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
             .select("word", "n", "first", "bucket", "asks", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("asked"),
                     F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("indexed")))
    found = parts.groupBy("first", "bucket", "asked", "indexed").applyInPandas(_search, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def group_spellings(documents: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of at least ``min_length`` letters and ``min_count`` occurrences
    with the spelling that each is a variant of.

    ``form`` is the most frequent word one inserted, deleted or replaced
    character away, if it occurs ``ratio`` times as often; ``root`` is the last
    word reached by following forms, the word itself if it has none. ``n_near``
    counts all words one edit away and ``form_n`` the form's occurrences.

    Null, empty and repeated texts count as they are; without words the result
    is empty. Other columns are ignored.
    """
    words = settled(count_words(documents, text, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words, min_length)
    kept = F.col("form_n") >= ratio * F.col("n")
    forms = settled(words.join(near, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(kept, F.col("form")).alias("form"),
                            F.when(kept, F.col("form_n")).alias("form_n")), "forms")
    # Forms are more frequent than their variants, so paths end; each round doubles the steps taken.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = settled(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if not after.where("moved").head(1):
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
