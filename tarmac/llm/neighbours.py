"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random directions and cut into cells of fixed width;
each hash table does so with its own directions. A query visits the buckets of
a table in the order in which they are likely to hold near vectors, that is by
the distance from its projection to the bucket, and what all tables give is
ranked by the exact measure.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
QUERY_BLOCK_ROWS = 256
_BLOCK = "ids array<bigint>, vectors binary, width int"


class HashTables:
    """``tables`` sets of ``directions`` orthogonal directions, the same for
    every task since they follow from ``seed`` and the vectors' width."""

    def __init__(self, width: int, tables: int, directions: int, cell: float, seed: int):
        random = np.random.default_rng([seed, width])
        count = min(directions, width)
        self.cell = cell
        self.axes = [np.linalg.qr(random.standard_normal((width, count)))[0] for _ in range(tables)]
        self.shifts = [random.random(count) * cell for _ in range(tables)]

    def candidates(self, queries: np.ndarray, rows: np.ndarray, share: float, least: int) -> np.ndarray:
        """Which rows each query meets when it visits, in each table, the
        likeliest buckets until they hold ``share`` of the rows and at least
        ``least`` rows, or all if there are fewer."""
        met = np.zeros((len(queries), len(rows)), bool)
        for axes, shift in zip(self.axes, self.shifts):
            cells, bucket, held = np.unique(np.floor((rows @ axes + shift) / self.cell), axis=0, return_inverse=True, return_counts=True)
            low = cells * self.cell - shift
            at = queries @ axes
            gap = np.zeros((len(queries), len(cells)))
            for k in range(axes.shape[1]):
                gap += np.maximum(0, np.maximum(low[:, k] - at[:, k, None], at[:, k, None] - low[:, k] - self.cell)) ** 2
            order = np.argsort(gap, axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            visited = np.zeros(gap.shape, bool)
            np.put_along_axis(visited, order, before < max(share * len(rows), least), axis=1)
            met |= visited[:, bucket.ravel()]
        return met


def _blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Usable vectors in blocks of at most ``block_rows``, without a shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(lengths).tolist():
                alike = batch.filter(pa.array(lengths == width))
                matrix = alike.column(1).flatten().to_numpy().reshape(-1, width)
                keep = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                ids, matrix = alike.column(0).to_numpy()[keep], matrix[keep]
                for k in range(0, len(ids), block_rows):
                    yield pa.RecordBatch.from_pylist([{"ids": ids[k:k + block_rows], "vectors": matrix[k:k + block_rows].tobytes(),
                                                       "width": width}], pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("width", pa.int32())]))

    return (vectors.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
            .mapInArrow(pack, _BLOCK))


def _first_of_each(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows found for each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
    order = order[place < k]
    return q[order], ids[order], scores[order]


def nearest(vectors: DataFrame, is_query: F.Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20,
            tables: int = 4, directions: int = 8, cell: float = 0.25, share: float = 0.3, seed: int = 7) -> DataFrame:
    """The ``k`` rows of largest inner product found for each query row.

    Queries are the rows where ``is_query`` holds; a row is no candidate for
    its own id. They meet all rows in blocks, and in each block only the rows
    of the buckets they visit are ranked, at least ``k`` if there are as many.
    Pairs of blocks are dealt over a grid with a cell for each shuffle
    partition, so no task holds more than its share of the vectors.
    ``cell`` suits vectors of length
    about 1; others are scaled by the longest of their block, and lengthened
    by one more component so that nearest means largest product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to
    the smaller id. Vectors that are null, empty, zero or hold null or
    non-finite components take no part; vectors of different width never
    meet. Repeated ids take part as often as they occur.
    """
    found = found_by_cell(vectors, is_query, vec_id, vector, k, tables, directions, cell, share, seed)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score")))


def found_by_cell(vectors: DataFrame, is_query: F.Column, vec_id: str, vector: str, k: int,
                  tables: int, directions: int, cell: float, share: float, seed: int) -> DataFrame:
    """The ``k`` nearest rows of each query in every cell of the grid, however
    many blocks meet there, so what is found grows with the queries alone."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    cells = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every block of rows goes to all cells of a line, every block of queries to all of a column.
    lines = math.ceil(math.sqrt(cells))
    line = F.pmod(F.xxhash64("ids"), F.lit(lines)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(lines - 1)))
    everyone = _blocks(rows.drop("asks"), BLOCK_ROWS).select("*", line.alias("line"), every.alias("column"))
    queries = (_blocks(rows.where("asks").drop("asks"), QUERY_BLOCK_ROWS)
               .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "width", line.alias("column"), every.alias("line")))
    # A stated number of partitions keeps Spark from merging small ones: the work lies in the search, not in the bytes.
    place = ["line", "column"]
    pairs = everyone.repartition(lines * lines, *place).join(queries.repartition(lines * lines, *place), [*place, "width"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed: dict[int, HashTables] = {}
        # By block of queries: row in the block, id and score of the nearest so far.
        kept: dict[tuple[int, bytes, bytes], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for pair in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids, query_ids, width = np.array(pair["ids"]), np.array(pair["query_ids"]), pair["width"]
                block = np.frombuffer(pair["vectors"]).reshape(-1, width)
                asked = np.frombuffer(pair["query_vectors"]).reshape(-1, width)
                norms = np.linalg.norm(block, axis=1)
                longest = norms.max()
                lifted = np.column_stack([block / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))])
                sought = np.column_stack([asked / np.linalg.norm(asked, axis=1)[:, None], np.zeros(len(asked))])
                # Rows with the query's own id are met too, but do not count.
                least = k + int(np.unique(ids, return_counts=True)[1].max())
                if width not in hashed:
                    hashed[width] = HashTables(width + 1, tables, directions, cell, seed)
                met = hashed[width].candidates(sought, lifted, share, least)
                scores = np.where(met & (ids != query_ids[:, None]), asked @ block.T, -np.inf)
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
                # Products differ in the last digits with the order of additions; what ties is settled below.
                q, r = np.nonzero((scores >= least[:, None] - 1e-9) & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", asked[q], block[r])
                asking = (width, query_ids.tobytes(), hashlib.sha256(pair["query_vectors"]).digest())
                if asking in kept:
                    before = kept[asking]
                    q, near, exact = (np.concatenate(both) for both in zip(before, (q, ids[r], exact)))
                else:
                    near = ids[r]
                kept[asking] = _first_of_each(q, near, exact, k)
        for (_, query_ids, _), (q, near, exact) in kept.items():
            yield pa.record_batch([pa.array(np.frombuffer(query_ids, np.int64)[q]), pa.array(near), pa.array(exact)],
                                  ["query_id", "vec_id", "score"])

    return pairs.select("ids", "vectors", "width", "query_ids", "query_vectors").mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
