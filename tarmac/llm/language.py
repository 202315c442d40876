"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit for every language, in as many 64-bit
words as the languages need. Looking an n-gram up
gives the set of all languages that use it at once; a text's language is the
one with the most hits after the hits that chance alone explains are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import fold
from tarmac.llm.textscan import mix, sums_per_text, text_blocks

UNKNOWN = "und"
GRAM = 4
_LOWER = np.full(256, 32, np.uint32)
_LOWER[97:123] = _LOWER[65:91] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The GRAM bytes from each byte on as one number, and the bounds of each
    text's n-grams. Everything but letters and non-ASCII bytes reads as blank."""
    plain = np.append(_LOWER[data], np.full(GRAM, 32, np.uint32))
    n = len(data)
    codes = sum(plain[k:k + n] << np.uint32(8 * k) for k in range(GRAM))
    ends = np.maximum(offsets[1:] - GRAM + 1, offsets[:-1])
    return codes, np.column_stack([offsets[:-1], ends])


@dataclass
class LanguageFilter:
    languages: list[str]
    #: One row for each 64 languages.
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, members: np.ndarray, bits: int) -> LanguageFilter:
        """``members`` holds a place in ``languages`` for each of ``codes``."""
        slots = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
        for word, slot in enumerate(slots):
            own = members // 64 == word
            for place in cls.places(codes[own], bits):
                np.bitwise_or.at(slot, place, np.uint64(1) << (members[own] % 64).astype(np.uint64))
        filled = [((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** 2)

    @staticmethod
    def places(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(codes)
        return spread >> np.uint64(64 - bits), spread & np.uint64((1 << bits) - 1)

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the n-grams, and for each language those it knows
        less the false hits to be expected."""
        codes, bounds = grams(data, offsets)
        first, second = self.places(codes, self.slots.shape[1].bit_length() - 1)
        n = np.diff(bounds).ravel()
        flat = bounds.ravel()
        counts = np.zeros((len(n), len(self.languages)))
        for word, slot in enumerate(self.slots):
            known = slot[first] & slot[second]
            for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                counts[:, k] = sums_per_text((known >> np.uint64(k % 64)) & np.uint64(1), flat)[::2]
        return n, np.maximum(0, (counts - n[:, None] * self.chance) / (1 - self.chance))


def count_grams(documents: DataFrame, text: str, language: str) -> DataFrame:
    """(language, n-gram, occurrences) over all given documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            for k, name in enumerate(names.dictionary):
                texts = batch.column(0).filter(pa.compute.equal(names.indices, k))
                for _, data, offsets in text_blocks(texts, 1 << 25):
                    codes, bounds = grams(data, offsets)
                    inside = np.zeros(len(codes) + 1, np.int8)
                    np.add.at(inside, bounds[:, 0], 1)
                    np.add.at(inside, bounds[:, 1], -1)
                    found, times = np.unique(codes[inside.cumsum()[:-1] > 0], return_counts=True)
                    yield pa.record_batch([pa.array([name.as_py()] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                                           pa.array(times)], ["language", "gram", "n"])

    return (documents.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
            .where("text is not null and language is not null")
            .mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")))


def learn_filter(documents: DataFrame, text: str = "text", language: str = "lang", min_share: float = 2e-6,
                 contrast: float = 0.1, bits: int = 22) -> LanguageFilter:
    """A filter over all languages of the documents.

    An n-gram belongs to a language if it makes up at least ``min_share`` of
    the language's n-grams and ``contrast`` of its share in the language that
    uses it most. So at most 1 / ``min_share`` n-grams for each language are
    gathered, however large the corpus is.
    """
    counts = count_grams(documents, text, language)
    totals = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.uint64), bits)
    total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))
    rows = (counts.withColumn("share", F.col("n") / total[F.col("language")]).where(F.col("share") >= min_share)
            .select("language", "gram", "share").toArrow())
    codes, shares = rows["gram"].to_numpy().astype(np.uint64), rows["share"].to_numpy()
    places = {x: k for k, x in enumerate(languages)}
    members = np.array([places[x] for x in rows["language"].to_pylist()], np.uint64)
    order, inverse = np.unique(codes, return_inverse=True)
    most = np.zeros(len(order))
    np.maximum.at(most, inverse, shares)
    keep = shares >= contrast * most[inverse]
    return LanguageFilter.build(languages, codes[keep], members[keep], bits)


def identify_languages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                       folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predicts the language of every text.

    Learns from documents with a language outside fold ``held_out`` of
    ``folds`` (see ``samples.fold``). Returns ``doc_id``, ``held_out``,
    ``lang_pred`` (``und`` for null texts and those without a letter) and
    ``score``, the language's share of all corrected hits. Ties go to the
    language with more text. Other columns are ignored.
    """
    known = learn_filter(documents.where(fold(doc_id, folds) != held_out), text, language)
    shared = documents.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for row, data, offsets in text_blocks(column):
            _, hits = shared.value.hits(data, offsets) if shared.value.languages else (None, np.zeros((len(offsets) - 1, 0)))
            lettered = sums_per_text(_LOWER[data] != 32, offsets) > 0
            ascii_letters = sums_per_text((_LOWER[data] != 32) & (data < 128), offsets) > 0
            for k, counts in enumerate(hits):
                has = lettered[k] and (ascii_letters[k] or any(c.isalpha() for c in column[row + k].as_py()))
                best = int(counts.argmax()) if has and len(counts) else -1
                names.append(shared.value.languages[best] if best >= 0 else UNKNOWN)
                scores.append(float(counts[best] / counts.sum()) if best >= 0 and counts.sum() else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return (documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(fold(doc_id, folds) == held_out, F.lit(False)).alias("held_out"),
                             predict(F.col(text)).alias("found")).select("doc_id", "held_out", "found.*"))
