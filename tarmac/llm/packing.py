"""Packs tokenised examples into training sequences of fixed length.

Each example is a vector: tokens, one segment, loss-bearing tokens. Whole
examples go to the open sequence whose remaining room points the same way
(largest dot product); gaps that no whole example fills take a cut piece.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The same splits where no white space follows white space; without look-ahead it is much faster.
_SPLIT_SINGLE_SPACED = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
_END = "<|endoftext|>"
_PIECES = ("doc_id {id}, start bigint, length bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def load_encoder(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], np.ndarray]:
    """Text to ids by byte-level BPE from rank files: the ids that the JSON
    form of the vocabulary gives, several times as fast."""
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    general, single = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={_END: len(ranks)})
                       for split in (_SPLIT, _SPLIT_SINGLE_SPACED))
    spaced = re.compile(r"\s\s")
    return lambda text: (general if spaced.search(text) else single).encode_to_numpy(text, allowed_special="all")


@dataclass
class _Sequence:
    room: np.ndarray
    pieces: list = field(default_factory=list)


def _loss(start: int, length: int, tokens: int, silent: int) -> int:
    """Loss-bearing tokens of a piece: neither among the first ``silent`` of
    its example nor the last."""
    return max(0, min(start + length, tokens - 1) - max(start, silent))


def _fitting(start: int, tokens: int, silent: int, room: int, loss: int) -> int:
    """Length of the longest piece from ``start`` within both limits."""
    length = min(tokens - start, room)
    return length if _loss(start, length, tokens, silent) <= loss else max(0, silent - start) + loss


class Packer:
    """Fills sequences from a stream of examples, a bounded pool at a time."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)

    def pack(self, examples: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
        """Sequences of (example, start, length) for (example, tokens, silent),
        where the first ``silent`` tokens and the last one bear no loss. Full
        sequences are cut off long examples first; the rests are placed largest
        first. The last open sequence is cut into powers of two, which need no
        padding."""
        full, rests = [], []
        size, _, loss = self.limits.astype(int).tolist()
        for key, tokens, silent in examples:
            at = 0
            while at < tokens:
                length = _fitting(at, tokens, silent, size, loss)
                if at + length == tokens and length < size:
                    rests.append((key, at, length, tokens, silent))
                else:
                    full.append([(key, at, length)])
                at += length
        rests.sort(key=lambda x: (-x[2], x[0]))
        need = np.array([[length, 1, _loss(at, length, tokens, silent)] for _, at, length, tokens, silent in rests], float).reshape(-1, 3)
        scaled, left, first, done = need / self.limits, np.ones(len(rests), bool), 0, []
        while first < len(rests):
            if not left[first]:
                first += 1
                continue
            sequence = _Sequence(self.limits.copy())
            while sequence.room[:2].min() >= 1 and left[first:].any():
                fits = np.flatnonzero(left[first:] & (need[first:] <= sequence.room).all(axis=1)) + first
                if len(fits):
                    best = int(fits[np.argmax(scaled[fits] @ (sequence.room / self.limits))])
                    key, start, length, tokens, silent = rests[best]
                    left[best] = False
                else:  # nothing fits whole: the smallest rest gives what is missing
                    best = int(np.flatnonzero(left)[-1])
                    key, start, rest, tokens, silent = rests[best]
                    length = min(_fitting(start, tokens, silent, int(sequence.room[0]), int(sequence.room[2])), rest - 1)
                    if length < 1:
                        break
                    rests[best] = (key, start + length, rest - length, tokens, silent)
                    need[best] = rest - length, 1, _loss(start + length, rest - length, tokens, silent)
                    scaled[best] = need[best] / self.limits
                sequence.pieces.append((key, start, length))
                sequence.room -= length, 1, _loss(start, length, tokens, silent)
            done.append(sequence.pieces)
        return full + [part for pieces in done for part in self._unpadded(pieces)]

    def _unpadded(self, pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
        used = sum(length for _, _, length in pieces)
        if used == self.limits[0]:
            return [pieces]
        out, power = [], 1 << used.bit_length()
        pieces = pieces[::-1]
        while pieces:
            while power > used:
                power >>= 1
            part, room = [], power
            while room:
                key, start, length = pieces.pop()
                take = min(length, room)
                part.append((key, start, take))
                room -= take
                if take < length:
                    pieces.append((key, start + take, length - take))
            out.append(part)
            used -= power
        return out


def pack_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None,
                   vocabulary: str = "byte_bpe_50k", tokens: int = 1024, segments: int = 64,
                   loss_tokens: int | None = None, separator: int = 0, pool: int = 512,
                   silent: str | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences.

    A document is its token ids and then ``separator``, which bears no loss.
    Nor do its first tokens, a prompt for example, as many as the column
    ``silent`` says (null or no such column: none).
    A sequence holds at most ``tokens`` ids in at most ``segments`` pieces, of
    which ``loss_tokens`` (default: all) may bear loss. Every id lies in one
    piece. Each task packs pools of ``pool`` documents, so nothing is shuffled
    and memory does not grow with the table. Sequences are full or a power of
    two long; only the limits on segments and loss can leave others.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids``,
    ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). Null text is
    empty; repeated rows are packed as often as they occur; an empty table
    gives none; other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = load_encoder(folder, vocabulary), Packer(tokens, segments, loss_tokens or tokens)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, pool):
                rows = batch.slice(first, pool)
                ids = [np.append(encode(t or ""), separator).astype("<u4")
                       for t in rows.column(1).to_pylist()]
                placed = packer.pack([(k, len(x), min(quiet, len(x))) for k, (x, quiet) in enumerate(zip(ids, rows.column(2).to_pylist()))])
                pieces = [(k, start, length, sequence + s) for s, parts in enumerate(placed) for k, start, length in parts]
                sequence += len(placed)
                which, start, length, place = (np.array(x, np.int64) for x in zip(*pieces))
                before = np.cumsum(length) - length
                opens = np.append(True, place[1:] != place[:-1])
                parts = [ids[k][a:a + n] for k, a, n, _ in pieces]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(which)), pa.array(start), pa.array(length),
                    pa.ListArray.from_arrays(pa.array(np.append(before, before[-1] + length[-1]).astype(np.int32)),
                                             pa.array(np.concatenate(parts).view(np.int32))),
                    pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64()),
                    pa.array(np.array([len(x) for x in ids])[which]), pa.array(place),
                    pa.array(before - np.maximum.accumulate(np.where(opens, before, 0)))],
                    ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                            (F.greatest(F.lit(0), F.col(silent)) if silent else F.lit(0)).cast("int").alias("silent"))
    return rows.mapInArrow(pack, _PIECES.format(id=rows.schema["doc_id"].dataType.simpleString()))
