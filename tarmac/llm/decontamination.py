"""Finds and removes benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive normalised words. The
hashes of all windows form a set that every task holds while it slides over
the documents' words; each hit is compared word by word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.textscan import ALPHANUMERIC, hash_words, text_blocks, window_hashes, words_per_text

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FILTER_BITS = 20
_WINDOWS = "array<struct<length:int,hash:bigint,words:string>>"
_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "struct<n_words:bigint,runs:array<struct<first:int,last:int,start:int,end:int>>,items:array<string>>"


def benchmark_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """One row (item, length, hash, words) for each distinct window of an item."""

    @F.arrow_udf(_WINDOWS)
    def windows(column: pa.Array) -> pa.Array:
        rows = []
        for _, data, offsets in text_blocks(column):
            hashes, begins, ends = hash_words(data, offsets, ALPHANUMERIC)
            low = data.tobytes().translate(_LOWER)
            bounds = words_per_text(begins, offsets)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                length = min(size, hi - lo)
                keys = window_hashes(hashes[lo:hi], length) if length else []
                rows.append([{"length": int(length), "hash": int(key), "words": b" ".join(
                    low[begins[k]:ends[k]] for k in range(lo + i, lo + i + length)).decode(errors="replace")}
                    for i, key in enumerate(np.asarray(keys, np.uint64).view(np.int64))])
        return pa.array(rows, pa.list_(pa.struct([("length", pa.int32()), ("hash", pa.int64()), ("words", pa.string())])))

    return (items.select(F.col(item_id).cast("string").alias("item"), F.explode(windows(F.col(text))).alias("w"))
            .where("item is not null").select("item", "w.*").distinct())


class _WindowSet:
    """Window hashes of one block of the benchmark, with their words and items."""

    def __init__(self, rows: pa.Table):
        keys = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.next = np.append(self.first[1:], len(order))
        self.items = rows["item"].combine_chunks().take(pa.array(order))
        self.words = rows["words"].combine_chunks().take(pa.array(order))
        self.lengths = np.unique(rows["length"].to_numpy()).tolist()
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray, text_of: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of windows in the set, and the windows' places in it."""
        windows = window_hashes(hashes, length)
        at = np.flatnonzero(self.filter[windows >> np.uint64(64 - _FILTER_BITS)])
        at = at[text_of[at] == text_of[at + length - 1]]
        place = np.minimum(np.searchsorted(self.keys, windows[at]), len(self.keys) - 1)
        same = self.keys[place] == windows[at]
        return at[same], place[same]


def _scan(documents: DataFrame, text: str, window_rows: pa.Table) -> F.Column:
    index = documents.sparkSession.sparkContext.broadcast(_WindowSet(window_rows))

    @F.arrow_udf(_FOUND)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = index.value
        for column in columns:
            counts, runs, items = [], [None] * len(column), [None] * len(column)
            for row, data, offsets in text_blocks(column):
                hashes, begins, ends = hash_words(data, offsets, ALPHANUMERIC)
                bounds = words_per_text(begins, offsets)
                counts.append(np.diff(bounds))
                text_of = np.repeat(np.arange(len(offsets) - 1), counts[-1])
                found: dict[int, list[tuple[int, int, int]]] = {}
                low = chars = None
                for length in known.lengths:
                    for at, place in zip(*(x.tolist() for x in known.hits(hashes, text_of, length))):
                        if low is None:
                            low = data.tobytes().translate(_LOWER)
                            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                        said = b" ".join(low[begins[k]:ends[k]] for k in range(at, at + length))
                        if said.decode(errors="replace") == known.words[known.first[place]].as_py():
                            found.setdefault(int(text_of[at]), []).append((at, at + length, place))
                for k, hits in found.items():
                    merged: list[list[int]] = []
                    for first, last, _ in sorted(hits):
                        if merged and first <= merged[-1][1]:
                            merged[-1][1] = max(last, merged[-1][1])
                        else:
                            merged.append([first, last])
                    base = chars[offsets[k]]
                    runs[row + k] = [{"first": a - bounds[k], "last": b - bounds[k], "start": chars[begins[a]] - base,
                                      "end": chars[ends[b - 1]] - base} for a, b in merged]
                    items[row + k] = sorted({known.items[i].as_py() for _, _, place in hits
                                             for i in range(known.first[place], known.next[place])})
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array([x or [] for x in runs], _RUNS), pa.array([x or [] for x in items], pa.list_(pa.string()))],
                ["n_words", "runs", "items"])

    return scan(F.col(text))


def find_leaks(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = 10,
               max_windows: int = 500_000) -> DataFrame:
    """Benchmark passages in each document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. A benchmark item occurs where ``window`` consecutive words of it
    occur (all its words, if it has fewer). Returns ``doc_id``, ``n_words``,
    ``runs`` (word positions first/last and character positions start/end of
    passages, ends exclusive), ``n_hit`` (words in passages) and ``items``.

    Tasks hold the windows of at most ``max_windows`` at a time; a larger
    benchmark is split by hash and the documents are scanned once for each
    part. Null or empty texts have no words; items without id or words are
    ignored; an empty benchmark finds nothing. Other columns are ignored.
    """
    windows = benchmark_windows(items, item_id, item_text, window)
    parts = max(1, -(-windows.count() // max_windows))
    each = [_scan(documents, text, windows.where(F.pmod("hash", F.lit(parts)) == k).toArrow()) for k in range(parts)]
    found = documents.select(F.col(doc_id).alias("doc_id"), F.array(*each).alias("found"))
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"] - 1))))
    return (found.select("doc_id", F.col("found")[0]["n_words"].alias("n_words"),
                         F.array_sort(F.flatten("found.runs")).alias("runs"),
                         F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"))
            .withColumn("n_hit", F.size(covered).cast("long")))


def remove_leaked_documents(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; columns stay.
    Rows without an id are kept."""
    leaked = find_leaks(documents, items, doc_id, **options).where("n_hit > 0").select(F.col("doc_id").alias(doc_id))
    return documents.join(leaked, doc_id, "left_anti").select(documents.columns)


def remove_leaked_passages(found: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """``found`` with the passages that ``runs`` lists cut out of ``text``."""
    whole = F.col(text)
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    step = lambda s, r: F.struct(
        F.concat(s["kept"], F.substring(whole, s["at"] + 1, F.greatest(r["start"] - s["at"], F.lit(0)))).alias("kept"),
        F.greatest(s["at"], r["end"]).alias("at"))
    return found.withColumn(text, F.aggregate(runs, start, step,
                                              lambda s: F.concat(s["kept"], F.substring(whole, s["at"] + 1, F.length(whole)))))
