"""Near duplicates: documents whose sets of word shingles overlap by a given share."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingle_sets
from tessera.sources.tables import read_table, written

BANDS, ROWS = 40, 6
BLOCK = 1 << 22  # characters of a bucket's texts that one task compares with as many others


class OnePermutationSignature:
    """Band keys of a set from one hash per element.

    The hash range is cut into ``bands * rows`` equal bins and each bin keeps its smallest
    hash.  An empty bin borrows from the first filled bin in its own random order of all
    bins, so two sets agree in any bin with a chance equal to their overlap.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        k = bands * rows
        self.edges = np.array([-(-j * 2**64 // k) for j in range(k)], np.uint64)
        random = np.random.Generator(np.random.PCG64(7))
        self.order = np.argsort(random.random((k, k)), axis=1).astype(np.int16)
        self.label = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for sorted distinct ``hashes`` (at least one)."""
        first = np.searchsorted(hashes, self.edges)
        filled = first < np.append(first[1:], len(hashes))
        value = hashes[np.minimum(first, len(hashes) - 1)]
        if not filled.all():
            full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
            value[empty] = value[full[self.order[empty][:, full].argmin(axis=1)]]
        value = value.reshape(self.bands, self.rows)
        key = self.label
        for r in range(self.rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + value[:, r])
        return key.view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = OnePermutationSignature(BANDS, ROWS)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                sizes.append(len(hashes))
                keys.append(blake2b(hashes.tobytes(), digest_size=16).digest())
                bands.append(signature.band_keys(hashes) if len(hashes) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *bands]))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` or more.

    Where ``docs`` has several texts of an id, any of them can link it.
    """
    rows = (pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[tuple[int, bytes], np.ndarray] = OrderedDict()

        def shingles(doc: int, column: pa.Array, row: int) -> np.ndarray:
            key = doc, blake2b(column[row].as_buffer() or b"", digest_size=16).digest()
            if key not in recent:
                recent[key] = next(shingle_sets(column.slice(row, 1), words))
                if len(recent) > 64:
                    recent.popitem(last=False)
            recent.move_to_end(key)
            return recent[key]

        for batch in batches:
            ids = [batch.column(0).to_pylist(), batch.column(1).to_pylist()]
            keep = []
            for row, (a, b) in enumerate(zip(*ids)):
                x, y = shingles(a, batch.column(2), row), shingles(b, batch.column(3), row)
                both = 0
                if len(x) and len(y) and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    at = np.searchsorted(y, x)
                    both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(run, "a long, b long")


def _in_blocks(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal the members of each bucket, with their texts, into pairs of bounded blocks.

    ``places`` has (bucket, lead, component).  In some pair of blocks of its bucket, every
    member meets each one of another component.  The members of the bucket's largest
    component need not meet each other, so they have blocks of their own, with numbers
    below 0, and meet the others' blocks only.  Buckets with the same members count once, and
    those with two members are left out: the smaller one was the centre of the other.
    """
    sizes = texts.groupBy(F.col("doc_id").alias("lead")).agg(F.sum(F.length("text")).alias("size"))
    places = places.join(sizes, "lead")
    buckets = (places.groupBy("bucket", "component")
               .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("lead")).alias("mark"))
               .groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("home"), F.sum("size").alias("size"),
                                      F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"))
               .where("n > 2 and size > home.size").groupBy("n", "mark").agg(F.min_by(F.struct("home", "size"), "bucket").alias("b"),
                                                        F.min("bucket").alias("bucket"))
               .select("bucket", F.col("b.home.component").alias("home"),
                       F.ceil(F.col("b.home.size") / BLOCK).cast("int").alias("n_home"),
                       F.ceil((F.col("b.size") - F.col("b.home.size")) / BLOCK).cast("int").alias("n_rest")))
    at_home = F.col("component") == F.col("home")
    block = F.when(at_home, -1 - F.pmod(F.xxhash64("lead"), "n_home")).otherwise(F.pmod(F.xxhash64("lead"), "n_rest"))
    others = F.sequence(F.when(at_home, 0).otherwise(-F.col("n_home")), F.col("n_rest") - 1)
    return (places.join(buckets, "bucket").withColumn("block", block.cast("int")).withColumn("other", F.explode(others))
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                    "lead", "component")
            .join(texts.withColumnRenamed("doc_id", "lead"), "lead")
            .select("bucket", "low", "high", "block", "lead", "component", "text"))


def _links_between(members: pa.Table, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of two blocks that belong to different components."""
    high, block, lead, component = (members[c].to_numpy() for c in ("high", "block", "lead", "component"))
    sets = list(shingle_sets(members["text"].combine_chunks(), words))
    size = np.array([len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(shingle, kind="stable")]
    first, begin = np.cumsum(holders) - holders, np.cumsum(size) - size
    found = [np.zeros((2, 0), np.int64)]
    for i in np.flatnonzero(block == high):
        own = shingle[begin[i]:begin[i] + size[i]]
        many = holders[own]
        both = np.bincount(owner[np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())],
                           minlength=len(sets))
        near = np.flatnonzero((both > 0) & (100 * both >= percent * (size + size[i] - both)) & (component != component[i]))
        found.append(np.stack([np.full(len(near), lead[i]), lead[near]]))
    return tuple(np.concatenate(found, axis=1))


def _remaining_links(places: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All links (a, b) between different components that share one of the buckets."""
    cell = ["bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(members: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _links_between(members, words, percent)], ["a", "b"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([held[c].to_numpy() for c in cell])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for begin, end in zip(cuts, cuts[1:]):
                yield linked(held.slice(begin, end - begin))
            held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield linked(held)

    return (_in_blocks(places, texts).repartition(*cell).sortWithinPartitions(*cell)
            .mapInArrow(run, "a long, b long").distinct())


def _links_of_repeated_ids(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) from each id with several different sets to the leads of these sets."""
    signed = signed.where("n_shingles > 0 and doc_id is not null").select("doc_id", "set_key")
    several = signed.groupBy("doc_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    return (signed.join(several.select("doc_id"), "doc_id").join(sets.select("set_key", "lead"), "set_key")
            .where("doc_id <> lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by near equality of their texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are lower-cased
    (A-Z) and split at white space; two documents are linked when the intersection of their
    sets of ``words``-word shingles has at least ``percent`` percent of the union's size.
    A text with fewer words is one shingle; null, empty and blank texts have none and are
    linked with nothing.  Rows without an id are left alone: component null, kept.  Rows that
    repeat an id are one document for the links.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links), kept (doc_id = component_id).

    Equal sets are merged first.  The rest meet in buckets of equal band keys.  Each bucket
    compares its members with one centre, so a bucket costs as many pairs as it has members.
    Where that leaves several components in a bucket, their members are compared with each
    other in blocks of bounded size, so no link inside a bucket is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = written(_signatures(docs, words), "signatures")
    sets = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                   .agg(F.min("doc_id").alias("lead"), F.first("bands").alias("bands")), "shingle-sets")
    places = sets.select("lead", F.explode("bands").alias("bucket"))
    crowded = places.groupBy("bucket").agg(F.min("lead").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = written(places.join(crowded.select("bucket", "centre"), "bucket"), "buckets")
    # Only texts that share a bucket are compared, and twice.
    texts = written(docs.join(members.select(F.col("lead").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    pairs = written(members.where("lead <> centre").select(F.col("lead").alias("a"), F.col("centre").alias("b"))
                    .distinct(), "pairs")
    links = written(_confirmed(pairs, texts, words, percent).union(_links_of_repeated_ids(signed, sets)), "pair-links")
    groups = written(connected_components(links), "components")
    placed = members.select("bucket", "lead").join(groups.withColumnRenamed("node", "lead"), "lead", "left")
    placed = placed.select("bucket", "lead", F.coalesce("component", "lead").alias("component")).distinct()
    found = written(_remaining_links(placed, texts, words, percent), "last-links")
    if not found.isEmpty():
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = written(connected_components(stars.union(found)), "components")

    named = (sets.join(groups.withColumnRenamed("node", "lead"), "lead", "left")
             .select("set_key", F.coalesce("component", "lead").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
