"""Text quality by a generalised additive model with pairwise interactions.

Each text becomes a few numbers about its words, characters and lines. Shallow
trees, boosted feature by feature in turn, add up to one lookup table for each
feature and for the feature pairs that explain most of what is left. A score
is a sum of looked-up values, so every decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import fold, labelled_sample
from tarmac.llm.storage import settled
from tarmac.llm.textscan import BLANK_SEPARATED, hash_words, mix, sums_per_text, text_blocks, words_per_text

FEATURES = ("log_words", "mean_word_length", "distinct_word_share", "repeated_next_word_share", "top_word_share",
            "symbol_share", "digit_share", "capital_share", "bare_symbol_word_share", "short_word_share",
            "log_words_per_line", "sentence_end_share")


def _byte_flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, np.int64)
    flags[list(characters)] = 1
    return flags


_SYMBOLS = _byte_flags(b"#$%&*+/<=>@[\\]^_`{|}~")
_DIGITS = _byte_flags(b"0123456789")
_CAPITALS = _byte_flags(bytes(range(65, 91)))
_ENDS = _byte_flags(b".!?")
_LETTERS = _byte_flags(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def measure(column: pa.Array) -> np.ndarray:
    """The FEATURES of each text, a row each; all 0 for null or empty texts."""
    blocks = []
    for _, data, offsets in text_blocks(column):
        hashes, begins, ends = hash_words(data, offsets, BLANK_SEPARATED)
        bounds = words_per_text(begins, offsets)
        n = np.diff(bounds)
        words, size = np.maximum(n, 1), np.maximum(np.diff(offsets), 1)
        text_of = np.repeat(np.arange(len(n)), n)
        lengths = ends - begins
        same_next = np.zeros(len(hashes), np.int64)
        same_next[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        keys, first, times = np.unique(hashes ^ mix(text_of), return_index=True, return_counts=True)
        top, distinct = np.zeros(len(n)), np.bincount(text_of[first], minlength=len(n))
        np.maximum.at(top, text_of[first], times)
        letters = np.append(0, np.cumsum(_LETTERS[data]))
        bare = letters[ends] == letters[begins]
        share = lambda flags, of: sums_per_text(flags, offsets if of is size else bounds) / of
        blocks.append(np.column_stack([
            np.log1p(n), share(lengths, words), distinct / words, share(same_next, words), top / words,
            share(_SYMBOLS[data], size), share(_DIGITS[data], size), share(_CAPITALS[data], size), share(bare, words),
            share(lengths <= 3, words), np.log1p(n / (1 + share(data == 10, size) * size)), share(_ENDS[data], words * 0 + size)]))
    return np.concatenate(blocks) if blocks else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of features."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)])

    def _coarse(self, bins: np.ndarray, k: int) -> np.ndarray:
        return bins[:, k] * self.coarse // (len(self.edges[k]) + 1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[self._coarse(bins, a), self._coarse(bins, b)]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(values)), -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over the ordered bins of one feature."""
    g, w = gradient.cumsum(), weight.cumsum()
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), _step(g[-1], w[-1]))


def _quarters(cells: np.ndarray) -> np.ndarray:
    """Sums of the four parts into which each pair of cuts divides a square."""
    total = cells.cumsum(axis=0).cumsum(axis=1)
    inner, down, across, whole = total[:-1, :-1], total[-1:, :-1], total[:-1, -1:], total[-1, -1]
    return np.stack([inner, across - inner, down - inner, whole - across - down + inner])


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.2, max_bins: int = 64,
        n_pairs: int = 6) -> AdditiveModel:
    """Cyclic boosting: in each round every feature gets a tree for what the
    others have not explained, then the strongest pairs get theirs."""
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(values) else np.zeros(0)
             for k in range(values.shape[1])]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(values) or labels.min() == labels.max():
        return model
    bins = model.bins(values)
    margin = model.margin(bins)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            g, w = left()
            step = rate * _tree(np.bincount(bins[:, k], g, len(table)), np.bincount(bins[:, k], w, len(table)))
            table += step
            margin += step[bins[:, k]]
    n = model.coarse
    cells = {(a, b): model._coarse(bins, a) * n + model._coarse(bins, b) for a in range(len(edges)) for b in range(a)}
    g, w = left()
    gain = {pair: (np.bincount(c, g, n * n) ** 2 / (np.bincount(c, w, n * n) + 1)).sum() for pair, c in cells.items()}
    for pair in sorted(gain, key=gain.get)[-n_pairs:]:
        model.pairs[pair] = np.zeros((n, n))
    for _ in range(rounds // 4):
        for pair, table in model.pairs.items():
            g, w = (np.bincount(cells[pair], x, n * n).reshape(n, n) for x in left())
            # One cut along each of the two features, at the best of all places.
            sums = [_quarters(x) for x in (g, w)]
            i, j = divmod(int((sums[0] ** 2 / (sums[1] + 1)).sum(axis=0).argmax()), n - 1)
            low_i, low_j = np.arange(n)[:, None] > i, np.arange(n)[None, :] > j
            step = rate * _step(*(x[:, i, j] for x in sums))[2 * low_i + low_j]
            table += step
            margin += step.ravel()[cells[pair]]
    return model


def score_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", folds: int = 4, held_out: int = 2, max_fit_rows: int = 20_000,
                  threshold: float = 0.7) -> DataFrame:
    """Scores every document's quality between 0 and 1 (1: good).

    The model is fitted on at most ``max_fit_rows`` labelled documents outside
    fold ``held_out`` of ``folds`` (see ``samples.fold``) and sees nothing but
    the texts' FEATURES. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold``). Null texts count as empty. Without
    usable labels every score is 0.5. Other columns are ignored.
    """
    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        values = measure(column)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)),
                                        pa.array(values.ravel()))

    measured = settled(documents.select(F.col(doc_id).alias("doc_id"), features(F.col(text)).alias("features")), "features")
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where(fold("doc_id", folds) != held_out)
    rows = labelled_sample(measured, known, "doc_id", "label", max_fit_rows).select("features", "label").toArrow()
    values = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = fit(values, rows["label"].to_numpy().astype(float))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return (measured.select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                            score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those predicted to be bad; columns stay. Rows
    without an id are kept."""
    bad = score_quality(documents, labels, doc_id, **options).where("predicted = 0").select(F.col("doc_id").alias(doc_id))
    return documents.join(bad, doc_id, "left_anti").select(documents.columns)
