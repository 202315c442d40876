"""Token ids as compressed blocks that can be decoded side by side.

Documents are tokenised in order of their ids and gathered in blocks of about a
million token ids. One frequency table, counted over all of them, serves every
block. A block is coded by an asymmetric numeral system: its ids are dealt over
many interleaved coder states that share one stream of 32-bit words. At regular
checkpoints the block keeps all states, the place in the stream and a checksum
of the ids up to the next one, so any stretch can be decoded and verified
without what lies before it.

A folder holds two Parquet tables: ``frequencies`` (id, frequency) and
``blocks``, in subfolders that ascend with the document ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.packing import load_encoder
from tarmac.llm.storage import new_folder, remove_folder, write_once

BLOCK_IDS = 1 << 20
#: Frequencies add up to a power of two: at least 2 ** LEAST_PRECISION and four
#: times the number of ids. The decoder's table is as large and should stay in cache.
LEAST_PRECISION = 16
LANES = 2048
#: Steps of all lanes between two checkpoints.
STEPS = 256
_LOW = np.uint64(1 << 32)
_WORD = np.uint64(32)
_PLACE = "part int, block int, before bigint, doc_ids array<{id}>, doc_tokens array<bigint>"
_CODED = _PLACE + ", lanes int, states binary, places array<bigint>, checksums array<bigint>, words binary"


class Coder:
    """Codes token ids by a frequency table ``{id: frequency}``."""

    def __init__(self, frequencies: dict[int, int]):
        ids = np.array(sorted(frequencies), np.int64)
        each = np.array([frequencies[k] for k in ids.tolist()], np.int64)
        self.precision = int(each.sum()).bit_length() - 1
        if each.sum() != 1 << self.precision:
            raise ValueError("frequencies must add up to a power of two")
        self.frequency, self.start = np.zeros((2, int(ids[-1]) + 1), np.uint64)
        self.frequency[ids], self.start[ids] = each, np.cumsum(each) - each
        self.id_of_slot = np.repeat(ids.astype(np.uint16 if ids[-1] < 1 << 16 else np.int32), each)

    def encode(self, ids: np.ndarray) -> dict:
        """A block's states, places and checksums at each checkpoint, and words."""
        lanes = max(1, min(LANES, len(ids) // STEPS))
        state, words, length, kept = np.full(lanes, _LOW), [], 0, []
        shift, top = np.uint64(self.precision), np.uint64(64 - self.precision)
        places = ids.astype(np.int64)  # the index type that numpy need not convert
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            now = places[at:at + lanes]
            frequency, x = self.frequency[now], state[:len(now)]
            full = np.flatnonzero((x >> top) >= frequency)
            large = x[full]
            words.append(large.astype("<u4"))
            length += len(full)
            x[full] = large >> _WORD
            whole, rest = np.divmod(x, frequency)
            state[:len(now)] = (whole << shift) + rest + self.start[now]
            if at % (lanes * STEPS) == 0:
                kept.append((state.astype("<u8").tobytes(), length, zlib.crc32(ids[at:at + lanes * STEPS].astype("<u4").tobytes())))
        states, behind, checksums = zip(*kept[::-1])
        return {"lanes": lanes, "states": b"".join(states), "places": [length - x for x in behind], "checksums": list(checksums),
                "words": np.concatenate(words[::-1]).tobytes()}

    def decode(self, block: dict, n_ids: int, first: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids from ``first`` to ``stop`` of a block with ``n_ids``, decoded
        from the last checkpoint before ``first`` and verified."""
        lanes, words = block["lanes"], np.frombuffer(block["words"], "<u4")
        shift, mask = np.uint64(self.precision), np.uint64((1 << self.precision) - 1)
        stretch, stop = lanes * STEPS, n_ids if stop is None else min(stop, n_ids)
        begin = first // stretch * stretch
        out = np.empty(max(0, min(n_ids, -(-stop // stretch) * stretch) - begin), "<u4")
        for at in range(begin, begin + len(out), stretch):
            k, end = at // stretch, min(at + stretch, n_ids)
            state = np.frombuffer(block["states"], "<u8", lanes, k * lanes * 8).copy()
            place = block["places"][k]
            for step in range(at, end, lanes):
                x = state[:min(lanes, end - step)]
                slot = x & mask
                ids = self.id_of_slot[slot.view(np.int64)].astype(np.int64)
                x[:] = self.frequency[ids] * (x >> shift) + slot - self.start[ids]
                short = np.flatnonzero(x < _LOW)
                if place + len(short) > len(words):
                    raise ValueError(f"a block's words end before its ids {at} to {end}")
                x[short] = (x[short] << _WORD) | words[place:place + len(short)]
                place += len(short)
                out[step - begin:step - begin + len(ids)] = ids
            if zlib.crc32(out[at - begin:end - begin].tobytes()) != block["checksums"][k]:
                raise ValueError(f"ids {at} to {end} of a block do not match their checksum")
        return out[first - begin:stop - begin]


def shared_frequencies(counts: dict[int, int]) -> dict[int, int]:
    """Counts scaled to add up to a power of two; every id keeps at least one."""
    precision = max(LEAST_PRECISION, (4 * len(counts) - 1).bit_length())
    ids, spare, total = sorted(counts), (1 << precision) - len(counts), sum(counts.values())
    shares = {k: divmod(counts[k] * spare, total) for k in ids}
    left = spare - sum(whole for whole, _ in shares.values())
    more = set(sorted(ids, key=lambda k: (-shares[k][1], k))[:left])
    return {k: 1 + shares[k][0] + (k in more) for k in ids}


def _narrow(ids: np.ndarray) -> bytes:
    """Ids as bytes: 16-bit with a leading zero byte if all fit, else 32-bit after a one."""
    wide = len(ids) > 0 and int(ids.max()) > 0xFFFF
    return bytes([wide]) + ids.astype("<u4" if wide else "<u2").tobytes()


def _widened(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4" if data[0] else "<u2", offset=1).astype("<u4")


def _tokenised(documents: DataFrame, doc_id: str, text: str, folder: str, vocabulary: str, end: int) -> DataFrame:
    """Blocks of plain ids, in ascending order of document ids."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = load_encoder(folder, vocabulary), TaskContext.get().partitionId()
        block = before = size = 0
        keys, lengths, ids = [], [], []

        def row() -> pa.RecordBatch:
            values = np.concatenate(ids)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
                                    one(pa.concat_arrays(keys)), one(pa.array(lengths, pa.int64())), pa.array([_narrow(values)], pa.binary()),
                                    one(pa.array(np.bincount(values)))],
                                   ["part", "block", "before", "doc_ids", "doc_tokens", "ids", "counts"])

        for batch in batches:
            for k, value in enumerate(batch.column(1)):
                keys.append(batch.column(0).slice(k, 1))
                found = encode(value.as_py())
                ids += found, [end]
                lengths.append(len(found) + 1)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield row()
                    block, before, size, keys, lengths, ids = block + 1, before + size, 0, [], [], []
        if keys:
            yield row()

    return (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(gather, _PLACE.format(id=kind) + ", ids binary, counts array<bigint>"))


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            found = counts.values.to_numpy()
            longer, shorter = (found.copy(), total) if len(found) > len(total) else (total, found)
            longer[:len(shorter)] += shorter
            total = longer
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def write_tokens(documents: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None,
                 vocabulary: str = "byte_bpe_50k", end: int = 0) -> None:
    """Writes the token ids of all documents to ``folder``, each followed by
    ``end``.

    Null and empty texts are ``end`` alone. Rows that repeat an id lie side by
    side in order of their texts, a null id comes first, and other columns are
    ignored. Without documents the tables are empty. A block ends with a document,
    so a very long text makes a long block. The frequency table has one row for
    each token of the vocabulary and is the only thing that passes through the
    driver.
    """
    spark, plain = documents.sparkSession, new_folder(documents, "token-ids")
    blocks = write_once(_tokenised(documents, doc_id, text, tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary, end), plain)
    counts = blocks.select("counts").mapInArrow(_add_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = shared_frequencies({r.id: r.n for r in counts.collect()}) if blocks.head(1) else {}
    shared = spark.sparkContext.broadcast(table)
    coded = pa.schema([("lanes", pa.int32()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
                       ("checksums", pa.list_(pa.int64())), ("words", pa.binary())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value) if shared.value else None
        for batch in batches:
            for k, ids in enumerate(batch.column("ids")):
                block = pa.RecordBatch.from_pylist([coder.encode(_widened(ids.as_py()))], coded)
                place = batch.slice(k, 1).drop_columns(["ids"])
                yield pa.record_batch([*place.columns, *block.columns], [*place.schema.names, *coded.names])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    write_once(blocks.drop("counts").mapInArrow(code, _CODED.format(id=kind)), f"{folder}/blocks", *["part"] * bool(table))
    spark.createDataFrame(list(table.items()), "id bigint, frequency bigint").coalesce(1).write.parquet(f"{folder}/frequencies")
    remove_folder(spark, plain)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and ``ids``, little-endian 32-bit,
    the end id included. Without ``with_ids``, blocks are decoded and verified
    all the same but ``ids`` are null. A block that does not match its checksums
    fails the job."""
    table = spark.read.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast({r.id: r.frequency for r in table.collect()})
    blocks = spark.read.parquet(f"{folder}/blocks")
    names = ["part", "before", "doc_ids", "doc_tokens", "lanes", "states", "places", "checksums", "words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value) if shared.value else None
        for batch in batches:
            for k in range(batch.num_rows):
                tokens = batch.column("doc_tokens")[k].values.to_numpy()
                block = {name: batch.column(name)[k].as_py() for name in names[4:]}
                ids, ends = coder.decode(block, int(tokens.sum())), np.cumsum(tokens)
                each = [ids[a:b] for a, b in zip(ends - tokens, ends)]
                yield pa.record_batch([batch.column("part").take(pa.array(np.full(len(tokens), k))), batch.column("doc_ids")[k].values,
                                       pa.array(ends - tokens + batch.column("before")[k].as_py()), pa.array(tokens),
                                       pa.array([zlib.crc32(x) for x in each], pa.int64()),
                                       pa.array([x.tobytes() if with_ids else None for x in each], pa.binary())],
                                      ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    # One row for each written partition, as many as the file listing that the driver holds.
    totals = (blocks.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .groupBy("part").agg(F.sum("n").alias("n")))
    first = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    documents = blocks.select(*names).mapInArrow(read, f"part int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    return (documents.join(F.broadcast(first), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32", "ids"))
