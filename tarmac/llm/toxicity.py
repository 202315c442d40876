"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reporting verb or
plain word. Small transducers each follow one kind of context; composed into
one, they read a clause once and say of each insult or threat whether it is
aimed at someone, negated or reported. Which words insult, which ones threaten
(harmless unless a target stands in the clause), and the weight of each context
are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import fold, labelled_sample
from tarmac.llm.storage import settled
from tarmac.llm.textscan import ALPHANUMERIC, hash_words, mix, text_blocks, words_per_text

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your yours he she they them him her du dich dir ihr euch sie tu toi te vous ton lui eux tú ti usted ustedes ellos ella"
NEGATIONS = "not never no nor without nicht nie kein keine ohne pas jamais sans aucun nunca jamás sin ningún"
REPORTING = "said says say wrote writes called quoted claims sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"
SYMBOLS = {word: symbol for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTING)) for word in words.split()}
ALPHABET = ("word", "insult", "threat", "target", "negation", "report")
PREFIXES = (4, 5, 6, 7, 8)
_BREAKS = np.isin(np.arange(256), list(b".!?;:\n"))


def _closed_classes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words in SYMBOLS, and their places in ALPHABET."""
    words = [word.encode() for word in SYMBOLS]
    hashes, _, _ = hash_words(np.frombuffer(b" ".join(words), np.uint8), np.array([0, len(b" ".join(words))]), ALPHANUMERIC)
    order = np.argsort(hashes)
    return hashes[order], np.array([ALPHABET.index(symbol) for symbol in SYMBOLS.values()])[order]


_WORDS, _CLASSES = _closed_classes()


@dataclass(frozen=True)
class Transducer:
    """``moves[state][symbol]`` is the next state, ``puts[state]`` what is put
    out on reaching it, a number of ``bits`` bits. State 0 is the first."""

    moves: list[dict[str, int]]
    puts: list[int]
    bits: int = 1

    @classmethod
    def near(cls, symbol: str, reach: int) -> Transducer:
        """Puts out 1 for ``symbol`` and the ``reach`` words after it."""
        return cls([{s: reach + 1 if s == symbol else max(0, state - 1) for s in ALPHABET} for state in range(reach + 2)],
                   [0] + [1] * (reach + 1))

    @classmethod
    def after(cls, symbol: str) -> Transducer:
        """Puts out 1 from ``symbol`` to the end of the clause."""
        return cls([{s: int(s == symbol) for s in ALPHABET}, {s: 1 for s in ALPHABET}], [0, 1])

    def composed(self, other: Transducer) -> Transducer:
        """One machine that puts out what both would, ``other``'s bits higher."""
        states, moves = [(0, 0)], []
        for mine, its in states:
            ends = {s: (self.moves[mine][s], other.moves[its][s]) for s in ALPHABET}
            states.extend(dict.fromkeys(end for end in ends.values() if end not in states))
            moves.append({s: states.index(end) for s, end in ends.items()})
        return Transducer(moves, [self.puts[a] | other.puts[b] << self.bits for a, b in states], self.bits + other.bits)


#: Bits of a context: aimed, negated, reported.
GRAMMAR = reduce(Transducer.composed, (Transducer.near("target", 5), Transducer.near("negation", 3), Transducer.after("report")))


def read_clause(symbols: list[str]) -> set[int]:
    """Context codes of the insults and threats in a clause: bit 0 for a
    threat, then the bits of GRAMMAR. A threat counts only if a target stands
    in the clause, before or after."""
    state, found = 0, set()
    aimed = "target" in symbols
    for symbol in symbols:
        state = GRAMMAR.moves[state][symbol]
        if symbol == "insult" or symbol == "threat" and aimed:
            found.add((symbol == "threat") + 2 * GRAMMAR.puts[state])
    return found


def stems(data: np.ndarray, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its first PREFIXES bytes (0: too short)."""
    out = np.zeros((len(hashes), 1 + len(PREFIXES)), np.uint64)
    out[:, 0] = hashes
    padded = np.append(data, np.zeros(max(PREFIXES), np.uint8))
    head = np.zeros(len(hashes), np.uint64)
    for k in range(max(PREFIXES)):
        head = head * np.uint64(0x100000001B3) + ALPHANUMERIC[padded[begins + k]]
        if k + 1 in PREFIXES:
            out[:, PREFIXES.index(k + 1) + 1] = np.where(ends - begins > k, mix(head + np.uint64(k)), 0)
    return out


@dataclass(frozen=True)
class _Words:
    """The words of a block of texts. A stem is the hash of a word or of its
    beginning, with the lowest bit free."""

    stems: np.ndarray
    symbols: np.ndarray
    text_of: np.ndarray
    clause_of: np.ndarray

    @property
    def aimed(self) -> np.ndarray:
        """Whether a target stands in each word's clause."""
        return np.bincount(self.clause_of, self.symbols == ALPHABET.index("target"))[self.clause_of] > 0


def _read_words(column: pa.Array) -> Iterator[tuple[int, _Words]]:
    """(first row, words) of each block that has any."""
    for row, data, offsets in text_blocks(column):
        hashes, begins, ends = hash_words(data, offsets, ALPHANUMERIC)
        if not len(hashes):
            continue
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words_per_text(begins, offsets)))
        stops = np.append(0, np.cumsum(_BREAKS[data]))
        opens = (stops[begins[1:]] > stops[ends[:-1]]) | (text_of[1:] != text_of[:-1])
        at = np.minimum(np.searchsorted(_WORDS, hashes), len(_WORDS) - 1)
        yield row, _Words(stems(data, hashes, begins, ends) & ~np.uint64(1), np.where(_WORDS[at] == hashes, _CLASSES[at], 0),
                          text_of, np.append(0, np.cumsum(opens)))


def _distinct_marks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, text, mark) of the distinct marks of each text in a block: its
    stems, and once more with the lowest bit set where a target is near."""
    for row, words in _read_words(column):
        aimed = words.aimed
        marks = np.concatenate([words.stems, words.stems[aimed] | np.uint64(1)])
        text_of = np.repeat(np.concatenate([words.text_of, words.text_of[aimed]]), marks.shape[1])
        marks = marks.ravel()
        _, first = np.unique(marks ^ (mix(text_of) & ~np.uint64(1)), return_index=True)
        first = first[marks[first] > 1]
        yield row, text_of[first], marks[first]


def learn_offences(sample: DataFrame, min_precision: float = 0.9, risk: float = 0.05) -> np.ndarray:
    """Sorted marks of toxic texts: stems that insult wherever they stand, and
    with the lowest bit set those that threaten, in clauses with a target.

    Candidates occur in toxic texts and almost no others, and in so many that
    by chance not even one of all words would with a likelihood of ``risk``. Of
    these, the one that explains most of the toxic texts not yet explained is
    taken again and again, so words that merely stand beside an insult in
    copies of one text are left out. A word that explains only one more text
    is not taken, as that text's label may be wrong.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            for row, text_of, found in _distinct_marks(batch.column(0)):
                keys, place = np.unique(found, return_inverse=True)
                toxic = np.bincount(place, label[row + text_of], len(keys)).astype(np.int64)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(np.bincount(place) - toxic)],
                                      ["mark", "toxic", "clean"])

    counts = settled(sample.select("text", "label").mapInArrow(count, "mark bigint, toxic bigint, clean bigint")
                     .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 1"), "toxicity-marks")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    by_chance = counts.count() * F.pow(F.lit(share), "toxic")
    marking = counts.where((by_chance <= risk) & (F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean"))))
    candidates = np.sort(marking.select("mark").toArrow()["mark"].to_numpy().view(np.uint64))
    if not len(candidates):
        return candidates

    @F.arrow_udf("array<int>")
    def places(column: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(column))]
        for row, text_of, found in _distinct_marks(column):
            at = np.minimum(np.searchsorted(candidates, found), len(candidates) - 1)
            for k, place in zip(*(x[candidates[at] == found].tolist() for x in (text_of, at))):
                rows[row + k].append(place)
        return pa.array(rows, pa.list_(pa.int32()))

    texts = [set(x) for x in sample.where("label = 1").select(places("text").alias("p")).toArrow()["p"].to_pylist()]
    chosen = []
    while texts:
        gain = np.bincount(np.array([p for text in texts for p in text], np.int64), minlength=len(candidates))
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        chosen.append(best)
        texts = [text for text in texts if best not in text]
    return np.sort(candidates[chosen])


def clause_contexts(column: pa.Array, offences: np.ndarray) -> list[set[int]]:
    """For each text, the context codes of its offending clauses."""
    insults, threats = offences[offences & np.uint64(1) == 0], offences[offences & np.uint64(1) == 1] & ~np.uint64(1)
    seen = np.zeros(1 << 16, bool)
    seen[offences >> np.uint64(48)] = True
    out = [set() for _ in range(len(column))]
    for row, words in _read_words(column):
        word, kind = np.nonzero(seen[words.stems >> np.uint64(48)])
        found = words.stems[word, kind]
        symbols = words.symbols.copy()
        symbols[word[np.isin(found, threats)]] = ALPHABET.index("threat")
        symbols[word[np.isin(found, insults)]] = ALPHABET.index("insult")
        offending = np.unique(words.clause_of[(symbols == ALPHABET.index("threat")) | (symbols == ALPHABET.index("insult"))])
        for lo, hi in zip(*(np.searchsorted(words.clause_of, offending, side).tolist() for side in ("left", "right"))):
            out[row + int(words.text_of[lo])] |= read_clause([ALPHABET[k] for k in symbols[lo:hi].tolist()])
    return out


def score_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", folds: int = 5, held_out: int = 0, max_fit_rows: int = 10_000,
                   threshold: float = 0.5) -> DataFrame:
    """Scores every document's toxicity between 0 and 1 (1: toxic).

    Learns from at most ``max_fit_rows`` labelled documents outside fold
    ``held_out`` of ``folds`` (see ``samples.fold``). A document scores as its
    worst clause: the share of toxic texts among those with such a clause.
    Only offences that labelled texts show are known; the more labels, the
    rarer the ones that are learned. Returns ``doc_id``, ``held_out``, ``score``
    and ``predicted`` (1 from ``threshold``). Null texts count as empty;
    without labelled toxic texts every score is low. Repeated rows give repeated
    results, an empty table none. Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where(fold("doc_id", folds) != held_out)
    sample = settled(labelled_sample(rows, known, "doc_id", "label", max_fit_rows).select("text", "label"), "toxicity-sample")
    offences = learn_offences(sample)

    @F.arrow_udf("array<int>")
    def contexts(column: pa.Array) -> pa.Array:
        return pa.array([sorted(x) for x in clause_contexts(column, offences)], pa.list_(pa.int32()))

    seen = {r["context"]: (r["toxic"], r["n"]) for r in
            sample.select("label", F.explode_outer(contexts("text")).alias("context"))
            .groupBy("context").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()}
    known = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    usual = (known["toxic"] or 0) / max(known["n"], 1)
    # Few examples say little: one more text is assumed for each context, as toxic as those with any insult
    # (or any threat) are, and one more for these, as toxic as texts are overall.
    share = lambda codes, before: (sum(seen[k][0] for k in codes if k in seen) + before) / (sum(seen[k][1] for k in codes if k in seen) + 1)
    every = range(2 << GRAMMAR.bits)
    weight = np.array([share([k], share([other for other in every if (other - k) % 2 == 0], usual)) for k in every])
    toxic, n = seen.get(None, (0, 0))
    silent = (toxic + 0.01) / (n + 1)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([max((float(weight[k]) for k in x), default=silent) for x in clause_contexts(column, offences)], pa.float64())

    return (rows.select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
