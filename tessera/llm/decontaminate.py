"""Documents that contain benchmark passages, also with small changes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

Q = 8  # characters per q-gram; a power of two
EDITS = 0.08  # edits allowed per character of a passage
BLOCK = 4_000_000  # passage characters compared in one pass over the documents
_WINDOW = 1 << 16  # document characters searched at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 23
_BAND = 4096  # diagonals aligned at a time


class _Index(NamedTuple):
    """Runs of equal q-grams of a block of passages, sorted by hash, and the short passages."""

    ids: np.ndarray
    passages: list[np.ndarray]
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    run: np.ndarray
    present: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    longest: int
    short: list[tuple[int, int, str]]


def _characters(text: str) -> np.ndarray:
    """Code points with A-Z lower-cased and white space made equal; positions stay."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le", "surrogatepass")


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at each position, built by doubling its length."""
    value = codes.astype(np.uint64) + np.uint64(1)
    width, factor = 1, int(_STEP)
    while width < Q:
        value = value[:-width] * np.uint64(factor) + value[width:] if len(value) > width else value[:0]
        width, factor = 2 * width, factor * factor % 2**64
    return (value ^ (value >> np.uint64(32))) * _STEP


def _runs(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each run of equal q-grams at neighbouring places, and the runs' lengths."""
    first = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (places[1:] != places[:-1] + 1))[:len(grams)])
    return first, np.diff(np.append(first, len(grams)))


def _budget(length: int) -> int:
    """Edits that a passage may have."""
    return int(length * EDITS)


def _index(items: list[tuple[int, str]]) -> _Index:
    passages = [_characters(text) for _, text in items]
    grams = [_grams(p) if len(p) >= 2 * Q else np.zeros(0, np.uint64) for p in passages]
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    starts = np.cumsum([0, *map(len, grams)])
    owner = np.repeat(np.arange(len(items)), np.diff(starts))
    place = np.arange(len(every)) - starts[owner]
    first, run = _runs(every, place)
    order = np.argsort(every[first], kind="stable")
    first = first[order]
    present = np.zeros(2**_FILTER_BITS, bool)
    present[every >> np.uint64(64 - _FILTER_BITS)] = True
    sizes = np.array([len(p) for p in passages])
    edits = np.array([_budget(n) for n in sizes.tolist()])
    # With e edits, one of e + 1 pieces of a short passage is left as it was.
    short = [(item, size * k // (edits[item] + 1), _text(passages[item][size * k // (edits[item] + 1):size * (k + 1) // (edits[item] + 1)]))
             for item, size in enumerate(sizes.tolist()) if size < 2 * Q for k in range(edits[item] + 1)]
    return _Index(np.array([i for i, _ in items], np.int64), passages, every[first], owner[first], place[first], run[order],
                  present, edits, sizes - Q + 1 - Q * edits, int(sizes.max()), short)


def banded_alignment(passage: np.ndarray, region: np.ndarray, band: int, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best match of the whole ``passage`` inside ``region``.

    Cell j of row i is position i + j of the region; only ``band`` cells per row are kept.
    None if the best match needs more than ``edits`` insertions, deletions and replacements.
    """
    far = len(passage) + len(region) + 1
    cells = np.arange(band)
    padded = np.append(region, np.full(max(0, len(passage) + band - len(region)), 2**32 - 1, np.uint32))
    cost = np.where(cells <= len(region), 0, far)
    start = cells.copy()
    for i, code in enumerate(passage):
        straight = cost + (padded[i:i + band] != code)
        deleted = np.append(cost[1:], far) + 1
        take = deleted < straight
        best, origin = np.where(take, deleted, straight), np.where(take, np.append(start[1:], 0), start)
        best[i + 1 + cells > len(region)] = far
        # Insertions run along the row: the cheapest earlier cell plus its distance.
        lead = best - cells
        low = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == low, cells, 0))
        cost, start = low + cells, origin[source]
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), len(passage) + end


def _aligned(codes: np.ndarray, passage: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best match of a passage that begins about ``low`` to ``high`` in a text."""
    left = max(low - edits, -edits)  # before its start, a text has characters that match nothing
    band = high - left + 2 * edits + 2
    region = np.append(np.full(max(-left, 0), 2**32 - 1, np.uint32), codes[max(left, 0):max(left + len(passage) + band - 1, 0)])
    match = banded_alignment(passage, region, band, edits)
    return match and (match[0], max(left + match[1], 0), left + match[2])


def _candidates(codes: np.ndarray, begin: int, index: _Index) -> Iterator[tuple[int, int, int]]:
    """(item, low, high): ranges of diagonals that share enough q-grams with a passage.

    Diagonals are counted from the start of the text; a passage found at position p lies on
    diagonal p.  A run of equal q-grams in the text and one in the passage share a range of
    diagonals, whose counts rise, stay and fall by one.
    """
    grams = _grams(codes[begin:begin + _WINDOW + 2 * index.longest + Q])
    at = np.flatnonzero(index.present[grams >> np.uint64(64 - _FILTER_BITS)])
    first, length = _runs(grams[at], at)
    at = at[first]
    low = np.searchsorted(index.grams, grams[at], "left")
    many = np.searchsorted(index.grams, grams[at], "right") - low
    hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    if not len(hit):
        return
    ours, theirs = np.repeat(length, many), index.run[hit]
    owner, diagonal = index.owner[hit], np.repeat(at, many) - index.place[hit] - theirs + 1 + index.longest
    width, most = ours + theirs - 1, ours * theirs
    # A passage that shares too few q-grams with the whole text has no place in it.
    some = np.flatnonzero((np.bincount(owner, most, len(index.least)) >= index.least)[owner])
    if not len(some):
        return
    owner, diagonal, shared = owner[some], diagonal[some], None
    if most[some].max() > 1:
        ours, theirs, width = ours[some], theirs[some], width[some]
        step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        shared = np.minimum(np.minimum(step + 1, np.repeat(width, width) - step), np.repeat(np.minimum(ours, theirs), width))
        owner, diagonal = np.repeat(owner, width), np.repeat(diagonal, width) + step
    # A match stays within edits + 1 neighbouring diagonals, so within two neighbouring strips.
    strips, strip = np.unique((owner << 32) + diagonal // (index.edits[owner] + 1), return_inverse=True)
    counts = np.bincount(strip, shared)
    after, before = np.append(strips[1:] == strips[:-1] + 1, False), np.insert(strips[1:] == strips[:-1] + 1, 0, False)
    with_next = counts + np.where(after, np.append(counts[1:], 0), 0)
    least = index.least[strips >> 32]
    pairs = np.unique(np.concatenate([strips[with_next >= least], strips[~before & (counts >= least)] - 1]))
    for chain in np.split(pairs, np.flatnonzero(np.diff(pairs) != 1) + 1) if len(pairs) else []:
        item, size = int(chain[0] >> 32), int(index.edits[chain[0] >> 32]) + 1
        start = begin - index.longest + int(chain[0] & 0xFFFFFFFF) * size
        yield item, start, start + (len(chain) + 1) * size


def _matches(text: str, index: _Index) -> Iterator[tuple[int, int, int, int]]:
    """(item_id, start, end, edits) of each passage found in a text, once per place."""
    codes = _characters(text)
    done: dict[int, tuple[int, int]] = {}  # end of the last match, and of the places searched for it
    for begin in range(0, max(len(codes) - Q + 1, 0) if len(index.grams) else 0, _WINDOW):
        for item, low, high in _candidates(codes, begin, index):
            edits = int(index.edits[item])
            end, reach = done.get(item, (0, -index.longest))
            if low < reach:  # the window before has seen this place
                done[item] = end, max(reach, high)
                continue
            for start in range(max(low, end - edits), high, _BAND):  # places of one passage do not overlap
                match = _aligned(codes, index.passages[item], start, min(start + _BAND, high), edits)
                if match:
                    done[item] = match[2], high
                    yield int(index.ids[item]), match[1], match[2], match[0]
                    break
    found = set()
    plain = _text(codes) if index.short else ""
    for item, offset, piece in index.short:
        passage, edits = index.passages[item], int(index.edits[item])
        at = plain.find(piece)
        while at >= 0:
            match = _aligned(codes, passage, at - offset, at - offset, edits)
            if match:
                _, start, end = match
                alone = len(passage) >= Q or not (plain[max(start - 1, 0):start].isalnum() or plain[end:end + 1].isalnum())
                if alone and (item, start) not in found:
                    found.add((item, start))
                    yield int(index.ids[item]), start, end, match[0]
            at = plain.find(piece, at + 1)


def _passage_blocks(benchmark: DataFrame, shortest: int) -> Iterator[Broadcast]:
    """The passages of at least ``shortest`` characters, indexed and broadcast in blocks of BLOCK characters."""
    context = benchmark.sparkSession.sparkContext
    block, size = [], 0
    for row in benchmark.where(F.length("text") >= shortest).select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK:
            yield context.broadcast(tuple(_index(block)))
            block, size = [], 0
    if block:
        yield context.broadcast(tuple(_index(block)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """Places where documents contain a whole benchmark passage, up to a few edits.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  A-Z counts as a-z and all white space as equal.  A passage may have
    ``EDITS`` changed characters per character.  Passages of fewer than ``Q`` characters must
    stand between characters that are no letters or digits, and those of fewer than ``shortest``
    match nothing; so do null and empty passages and documents.  Where a text repeats so that a
    passage fits at many places that overlap, the first is returned.

    An edit destroys at most Q shared q-grams and shifts the rest by one diagonal, so only
    strips of diagonals that share enough q-grams are aligned.  Passages too short for that are
    searched by the pieces that their edits must leave whole.  The passages are compared in
    blocks of ``BLOCK`` characters, each in one pass over the documents without a shuffle.

    Returns (doc_id, item_id, start, end, edits), positions in characters of the document;
    a document without passages has no row.
    """
    schema = "doc_id long, item_id long, start long, end long, edits long"
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")

    def compare(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Index(*shared.value)
            for batch in batches:
                rows = [(doc.as_py(), *match) for doc, text in zip(batch.column(0), batch.column(1))
                        for match in _matches(text.as_py(), index)]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

        return texts.mapInArrow(run, schema)

    found = [compare(shared) for shared in _passage_blocks(benchmark, shortest)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = Q) -> DataFrame:
    """The rows of ``docs`` whose ``text`` contains none of the benchmark's passages.

    Rows keep all their columns and are neither moved nor numbered.  By default, passages of a word
    or two do not count, since they stand in many texts that have nothing to do with the benchmark.
    """
    def keep(shared: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            index = _Index(*shared.value)
            return pa.array([next(_matches(text.as_py() or "", index), None) is None for text in texts], pa.bool_())

        return clean("text")

    for shared in _passage_blocks(benchmark, shortest):
        docs = docs.where(keep(shared))
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
