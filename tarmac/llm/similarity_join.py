"""Joins texts whose sets of word n-grams are similar, without missing a pair.

The range of n-gram hashes is cut into segments, more than two similar sets
can differ in. Such sets therefore agree in a whole segment, or all but one
n-gram of it, and meet under a signature of that part. How many segments are
indexed whole and how many with all their one-deletion neighbours is chosen
for each band of set sizes by expected cost. Pairs that meet are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import settled, settled_alone, settled_in_parts
from tarmac.llm.textscan import BLANK_SEPARATED, hash_words, mix, text_blocks, window_hashes, words_per_text

#: Sizes in a band differ by this factor at most.
BAND_GROWTH = 1.6
#: Cost of a segment so small that unrelated sets agree in it, in signatures.
CHANCE_COST = 30
PARITY_BITS = 1024
#: Parts in which large tables are shuffled, one after another, to need less disk.
PARTS = 4
#: The same for signatures. Each part computes those of all texts twice.
INDEX_PARTS = 2


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct n-gram hashes of each text) by block. A text
    of fewer than ``size`` words has one n-gram, one without words none."""
    for row, data, offsets in text_blocks(column):
        hashes, begins, _ = hash_words(data, offsets, BLANK_SEPARATED)
        bounds = words_per_text(begins, offsets)
        whole = window_hashes(hashes, size)
        sets = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            found = whole[lo:hi - size + 1] if hi - lo >= size else window_hashes(hashes[lo:hi], hi - lo) if hi > lo else whole[:0]
            sets.append(np.unique(found))
        yield row, sets


@dataclass(frozen=True)
class Band:
    """Segments for sets of at most ``largest`` n-grams: ``exact`` of them
    indexed whole, ``loose`` ones, twice as wide, with one-deletion neighbours."""

    number: int
    largest: int
    exact: int
    loose: int

    @property
    def units(self) -> int:
        return self.exact + 2 * self.loose


def differences(size: int, percent: int) -> int:
    """How many n-grams a set of ``size`` and a larger similar one can differ in."""
    return (100 - percent) * size // percent


def _at_most(mean: float, count: int) -> float:
    return math.exp(-mean) * sum(mean ** k / math.factorial(k) for k in range(count + 1))


def size_bands(largest: int, percent: int) -> list[Band]:
    """Bands up to ``largest``, each with its cheapest allocation."""
    bands, low = [], 1
    while low <= largest:
        top = max(low, int(low * BAND_GROWTH) - 1)
        most = differences(top, percent)
        units = most + 1 + (2 + most // 50 if most > 8 else 0)
        each = top / units
        cost = lambda loose: (units - loose + 2 * loose * each + CHANCE_COST * (
            (units - 2 * loose) * _at_most(each, 1) + loose * _at_most(2 * each, 2)))
        loose = min(range(units // 2 + 1), key=cost) if most else 0
        bands.append(Band(len(bands), top, units - 2 * loose, loose))
        low = top + 1
    return bands


def signatures(sets: list[np.ndarray], band: Band, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``sets``, signature) of all segments and neighbours."""
    sizes = np.array([len(s) for s in sets])
    grams, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    unit = ((grams >> np.uint64(32)) * np.uint64(band.units) >> np.uint64(32)).astype(np.int64)
    segment = np.where(unit < band.exact, unit, band.exact + (unit - band.exact) // 2)
    first = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (of[1:] != of[:-1])))
    length = np.diff(first, append=len(grams))
    part = mix(grams + np.uint64(0x5851F42D4C957F2D))
    total = np.add.reduceat(part, first)
    salt = mix(np.uint64(band.number + 1) * np.uint64(1 << 40) + segment.astype(np.uint64))
    places, found = [of[first]], [mix(total ^ salt[first])]
    loose = segment >= band.exact
    if band.loose:
        less = loose & (np.repeat(length, length) > 1)
        places.append(of[less])
        found.append(mix((np.repeat(total, length) - part)[less] ^ salt[less]))
    # Sets may also agree in being (almost) empty in a segment. Where that could hide a
    # similar pair, the empty segments are indexed too.
    solid = np.where(loose[first], 2 * (length > 1), 1)
    weight = np.bincount(of[first], solid, len(sets))
    for k in np.flatnonzero(weight < np.minimum(sizes, band.largest) * (100 - percent) // percent + 1).tolist():
        held = np.zeros(band.exact + band.loose, bool)
        mine = of[first] == k
        held[segment[first][mine][solid[mine] > 0]] = True
        weak = np.flatnonzero(~held).astype(np.uint64)
        places.append(np.full(len(weak), k))
        found.append(mix(~mix(np.uint64(band.number + 1) * np.uint64(1 << 40) + weak)))
    return np.concatenate(places), np.concatenate(found)


def _set_key(grams: np.ndarray) -> int:
    """Identifies a set of n-grams."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64)) if len(grams) else 0


def _index(texts: DataFrame, size: int, percent: int, part: int) -> DataFrame:
    """(signature, key) of every different set, for one of INDEX_PARTS parts of
    all signatures; copies within a task count once."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        bands: list[Band] = []
        for batch in batches:
            for _, sets in ngram_sets(batch.column(0), size):
                fresh = {}
                for grams in sets:
                    if len(grams) and (key := _set_key(grams)) not in seen:
                        seen.add(key)
                        fresh[key] = grams
                if not fresh:
                    continue
                largest = max(map(len, fresh.values()))
                if not bands or bands[-1].largest < largest:
                    bands = size_bands(largest, percent)
                low = 1
                for band in bands:
                    # Similar sets meet in the band of the smaller one.
                    chosen = [(k, g) for k, g in fresh.items() if len(g) >= low and len(g) * percent <= 100 * band.largest]
                    low = band.largest + 1
                    if chosen:
                        place, found = signatures([g for _, g in chosen], band, percent)
                        keys = np.array([k for k, _ in chosen], np.int64)
                        mine = found % np.uint64(INDEX_PARTS) == part
                        yield pa.record_batch([pa.array(found[mine].view(np.int64)), pa.array(keys[place[mine]])], ["signature", "key"])

    return texts.select("text").mapInArrow(index, "signature bigint, key bigint")


def parity(grams: np.ndarray) -> np.ndarray:
    """Whether an odd or even number of n-grams falls in each of PARITY_BITS
    places, as 64-bit words. Two sets differ in at least as many n-grams as
    places."""
    odd = np.bincount((grams >> np.uint64(7)).astype(np.int64) & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and parities of a and b leave room for similar sets."""
    differ = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    a, b = F.col("n_a"), F.col("n_b")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


class _Comparison:
    """Exact comparison of pairs of sets, each named by its key."""

    def __init__(self, texts: DataFrame, sets: DataFrame, size: int, percent: int):
        self.texts, self.sets, self.size, self.percent = texts, sets, size, percent

    def side(self, name: str) -> DataFrame:
        return self.sets.select(F.col("key").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}"))

    def with_grams(self, keys: DataFrame) -> DataFrame:
        """(key, grams) of the distinct ``keys``, from one text of each, written down."""
        size = self.size

        @F.arrow_udf("array<bigint>")
        def grams(column: pa.Array) -> pa.Array:
            sets = [s for _, block in ngram_sets(column, size) for s in block]
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)),
                                            pa.array(np.concatenate(sets).view(np.int64)))

        wanted = settled(self.sets.join(keys, "key").select("doc_id", "key"), "wanted")

        def some(part: int) -> DataFrame:
            texts, chosen = (df.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part) for df in (self.texts, wanted))
            # A key has one id, so this drops repeated rows without another shuffle.
            return texts.join(chosen, "doc_id").dropDuplicates(["doc_id", "key"]).select("key", grams("text").alias("grams"))

        return settled_in_parts(some, PARTS, "sets")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The similar ones of the distinct pairs (a, b), written down."""
        return settled_alone(lambda: self._similar(pairs), "similar")

    def _similar(self, pairs: DataFrame) -> DataFrame:
        pairs = settled(pairs.join(self.side("a"), "a").join(self.side("b"), "b").where(_may_be_similar(self.percent)).select("a", "b"), "pairs")
        sets = self.with_grams(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
        a, b = (sets.select(F.col("key").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        union = F.size("grams_a") + F.size("grams_b") - F.col("common")
        return settled_in_parts(lambda part: (
            pairs.where(F.pmod("a", F.lit(PARTS)) == part).join(a, "a").join(b, "b").withColumn("common", common)
            .where(100 * F.col("common") >= self.percent * union).select("a", "b")), PARTS, "compared")

    def reach(self, keys: DataFrame) -> DataFrame:
        """(key, reach): ``percent`` times the size of the largest set among
        ``keys`` that may be similar to this one. N-grams that no other of the
        sets holds are common to no pair, so they bound a partner's size."""
        return settled_alone(lambda: self._reach(keys), "reach")

    def _reach(self, keys: DataFrame) -> DataFrame:
        grams = self.with_grams(keys).select("key", F.explode("grams").alias("gram"))
        own = settled_in_parts(lambda part: (
            grams.where(F.pmod("gram", F.lit(PARTS)) == part)
            .groupBy("gram").agg(F.count("*").alias("holders"), F.min("key").alias("key")).where("holders = 1")
            .groupBy("key").agg(F.count("*").alias("own"))), PARTS, "own").groupBy("key").agg(F.sum("own").alias("own"))
        shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
        return (self.sets.join(keys, "key").join(own, "key", "left")
                .select("key", ((100 + self.percent) * shared - self.percent * F.col("n_shingles")).alias("reach")))

    def left_over(self, apart: DataFrame, reach: DataFrame) -> DataFrame:
        """Pairs (a, b) that may be similar among members (signature, key,
        root) with different roots; ``reach`` is that of their keys.

        Of two similar sets, each must be within the other's reach. So at least
        one reaches sets of its own size, and two sets with many n-grams of
        their own, like most strays around a much copied text, never pair.
        """
        members = apart.select("signature", "key", "root").join(reach, "key").join(self.sets.select("key", "n_shingles", "parity"), "key")
        members = members.withColumn("size", self.percent * F.col("n_shingles")).withColumn("open", F.col("reach") >= F.col("size"))
        least = members.where("open").groupBy("signature").agg(F.min("size").alias("least"), F.min("root").alias("x"), F.max("root").alias("y"))
        # A member that is not open stays if an open one of another root may be within its reach.
        members = _of_several_roots(members.join(least, "signature").where("open or reach >= least and (root <> x or root <> y)")
                                    .drop("least", "x", "y"), "within-reach")
        sides = [members.select("signature", *(F.col(c).alias(f"{c}_{x}") for c in ("key", "root", "reach", "size", "open", "parity")),
                                F.col("n_shingles").alias(f"n_{x}")) for x in "ab"]
        met = sides[0].join(sides[1].where("open_b"), "signature").where(
            "root_a <> root_b and size_a <= reach_b and size_b <= reach_a and (not open_a or key_a < key_b)").where(_may_be_similar(self.percent))
        return met.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def _of_several_roots(members: DataFrame, name: str) -> DataFrame:
    """Members of signatures whose members have different roots."""
    split = settled(members.groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("signature"), "split")
    return settled(members.join(split, "signature"), name)


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their roots, of signatures whose members are not all linked."""
    placed = members.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    return _of_several_roots(placed, "apart")


def _with_hub(members: DataFrame, rank: Column) -> DataFrame:
    """Distinct pairs (a, b) of each signature's highest ranked member with
    those of other roots."""
    hubs = settled(members.groupBy("signature").agg(F.max_by(F.struct("key", "root"), rank).alias("hub")), "hubs")
    return (members.join(hubs, "signature").where("root <> hub.root")
            .select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b")).distinct())


def similar_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts.

    Words are runs of anything but white space, A-Z in lower case; a text is
    its set of distinct n-grams of ``size`` words. Two texts link if the common
    n-grams are at least ``percent`` of all of both. Returns ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id``, the smallest id
    reachable by links. Null texts and texts without words have no n-grams and
    no links. Repeated rows give repeated results and an empty table gives
    none. Rows without an id are left out; other columns are ignored.
    """
    texts = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return settled_alone(lambda: _groups(texts, size, percent), "groups")


def _groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    @F.arrow_udf("struct<n_shingles:bigint,key:bigint,parity:array<bigint>>")
    def sized(column: pa.Array) -> pa.Array:
        sets = [s for _, block in ngram_sets(column, size) for s in block]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()),
                                           pa.array([_set_key(s) for s in sets], pa.int64()),
                                           pa.array([parity(s) for s in sets], pa.list_(pa.int64()))], ["n_shingles", "key", "parity"])

    rows = settled(texts.select("doc_id", sized("text").alias("s")).select("doc_id", "s.*"), "sets-by-document")
    sets = settled(rows.where("n_shingles > 0").groupBy("key").agg(F.min_by(F.struct("doc_id", "n_shingles", "parity"), "doc_id").alias("s"))
                   .select("key", "s.*"), "different-sets")

    def met(part: int) -> DataFrame:
        index = _index(texts, size, percent, part)
        shared = settled(index.groupBy("signature").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x < y").select("signature"), "shared")
        return index.join(shared, "signature").distinct()

    members = settled_in_parts(met, INDEX_PARTS, "members")
    compare = _Comparison(texts, sets, size, percent)
    # Most groups hang together by links to one member of each signature, or to the one with
    # the fewest n-grams of its own, which lies in the middle of many near copies ...
    links = compare.similar(_with_hub(members.withColumn("root", F.col("key")), F.bitwise_not("key")))
    apart = _still_apart(members, connected_components(links))
    reach = compare.reach(apart.select("key").distinct())
    central = compare.similar(_with_hub(apart.join(reach, "key"), F.struct("reach", "key")))
    links = settled(links.union(central), "similar")
    apart = _still_apart(members, connected_components(links))
    # ... so only pairs that are still apart are left to compare.
    links = settled(links.union(compare.similar(compare.left_over(apart, reach))), "similar")
    roots = connected_components(links)
    named = sets.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(least, "root").select("key", "component_id")
    return (rows.join(groups, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_first(documents: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``documents`` with only the smallest id of each group of similar texts;
    columns stay. Rows without an id are kept."""
    repeats = similar_groups(documents, doc_id, **options).where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id))
    return documents.join(repeats, doc_id, "left_anti").select(documents.columns)
