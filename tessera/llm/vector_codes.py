"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.sources.tables import read_table, written

SCALE = 1024  # vector components count as whole numbers of 1 / SCALE
_LARGEST = 1 << 22  # up to this size, squared distances are exact in doubles
_ROWS = 1 << 16  # vectors searched at a time
_STEP = 64  # neighbours compared at a time


class NeighbourSearch:
    """Nearest entries by walking lists of neighbours.

    Every entry has a list of all entries by distance from it.  A search starts at some entry and
    follows its list; at a closer entry it goes on with that one's list.  What lies more than twice
    as far from the current entry as the vector does can't be closer, so the search ends there.
    Entries seen once are not compared again.  Of equally near entries, the first one wins.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.norm = (self.entries ** 2).sum(axis=1)
        self.apart = self.norm[:, None] + self.norm - 2 * self.entries @ self.entries.T
        self.near = np.argsort(self.apart, axis=1, kind="stable")

    def _distances(self, x: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return (x ** 2).sum(axis=1)[:, None] + self.norm[entries] - 2 * x @ self.entries[entries].T

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row of ``x``, and the squared distance."""
        x = x.astype(np.float64)
        starts = np.arange(0, len(self.entries), 16)
        distances = self._distances(x, starts)
        at = starts[distances.argmin(axis=1)]
        best = distances.min(axis=1)
        seen = np.zeros((len(x), len(self.entries)), bool)
        seen[:, starts] = True
        waiting = np.arange(len(x))
        while len(waiting):
            waiting = waiting[np.argsort(at[waiting], kind="stable")]
            moved = []
            for rows in np.split(waiting, np.flatnonzero(np.diff(at[waiting])) + 1):
                entry = at[rows[0]]
                order, apart = self.near[entry], self.apart[entry]
                for begin in range(0, len(order), _STEP):
                    rows = rows[apart[order[begin]] <= 4 * best[rows]]
                    if not len(rows):
                        break
                    step = np.sort(order[begin:begin + _STEP])
                    step = step[~seen[np.ix_(rows, step)].all(axis=0)]
                    if not len(step):
                        continue
                    seen[np.ix_(rows, step)] = True
                    distances = self._distances(x[rows], step)
                    first = distances.argmin(axis=1)
                    found, distance = step[first], distances[np.arange(len(rows)), first]
                    closer = (distance < best[rows]) | ((distance == best[rows]) & (found < entry))
                    best[rows[closer]], at[rows[closer]] = distance[closer], found[closer]
                    moved.append(rows[closer])
                    rows = rows[~closer]
            waiting = np.concatenate(moved) if moved else waiting[:0]
        return at, best.astype(np.int64)


def _whole(vectors: pa.Array) -> np.ndarray:
    """Matrix of floor(SCALE * x) of vectors that have equal lengths."""
    matrix = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(vectors), -1)
    if len(matrix) and np.abs(matrix).max() > _LARGEST:
        raise ValueError(f"vector components must lie within {_LARGEST // SCALE} of 0")
    return matrix.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about _ROWS rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _part_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(part, entry, position, total, n): sums of the vector parts nearest to each entry."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NeighbourSearch(book) for book in books]
        total, n = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for rows in _blocks(batches):
            if not len(rows):
                continue
            pieces = np.split(_whole(rows["vector"].combine_chunks()), parts, axis=1)
            for part, (search, piece) in enumerate(zip(searches, pieces)):
                nearest, _ = search.nearest(piece)
                order = np.argsort(nearest, kind="stable")
                used, first = np.unique(nearest[order], return_index=True)
                total[part, used] += np.add.reduceat(piece[order], first, axis=0)
                n[part] += np.bincount(nearest, minlength=size)
        part, entry = np.nonzero(n)
        columns = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width), len(part)),
                   total[part, entry].ravel(), np.repeat(n[part, entry], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns],
                                         ["part", "entry", "position", "total", "n"])

    return (vectors.select("vector").mapInArrow(run, "part long, entry long, position long, total long, n long")
            .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def _coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every row of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NeighbourSearch(book) for book in books]
        for rows in _blocks(batches):
            if not len(rows):
                continue
            pieces = np.split(_whole(rows["vector"].combine_chunks()), len(books), axis=1)
            nearest, distances = zip(*(search.nearest(piece) for search, piece in zip(searches, pieces)))
            digits = np.stack(nearest, axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            yield from pa.table({
                "vec_id": rows["vec_id"], "label": rows["label"],
                "code": pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                "error": pa.array(np.sum(distances, axis=0))}).to_batches()

    schema = vectors.schema
    return vectors.mapInArrow(run, f"vec_id {schema['vec_id'].dataType.simpleString()}, "
                                   f"label {schema['label'].dataType.simpleString()}, code string, error long")


def vector_codes(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """Learn a codebook for each part of the vectors, and encode every vector with them.

    ``vectors`` needs ``vec_id``, ``vector`` and ``label``; other columns are ignored.  Components
    count as floor(1024 * x).  Vectors are cut into ``parts`` equal parts.  Codebooks start as the
    parts of the ``size`` (at most 256) vectors with the smallest ids, null ids last, and get better
    in ``rounds`` rounds: every part goes to its nearest entry (the first of equally near ones), and
    every entry becomes the rounded-down mean of its parts.

    Vectors that are null or hold a null or non-finite component are left out, as are those whose
    length is 0, no multiple of ``parts`` or not that of the vector with the smallest id.
    Components beyond 4,096 from 0 stop the job, since distances would not be exact.

    Returns one row per vector: vec_id, code (two hex digits per part), error (squared distance to
    the entries), label_error (errors of all vectors with this label, null being one) and
    codebooks_sha256 (of all entries' components).
    The vectors are read ``rounds + 2`` times; what leaves a task is one sum per codebook component.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "vector", "label").where(F.coalesce(usable, F.lit(False)))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(size).select("vector").toArrow()["vector"].combine_chunks()
    width = len(first[0]) if len(first) else parts
    first = first.filter(pc.equal(pc.list_value_length(first), width))
    vectors = vectors.where(F.size("vector") == width)
    books = np.stack(np.split(_whole(first), parts, axis=1)) if len(first) else np.zeros((parts, 1, width // parts), np.int64)
    for _ in range(rounds if len(first) else 0):
        for part, entry, position, total, n in _part_sums(vectors, books).collect():  # at most one row per component
            books[part, entry, position] = total // n
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = written(_coded(vectors, books), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach_groups(coded, labels, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector"))
