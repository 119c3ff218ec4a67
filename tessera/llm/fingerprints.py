"""Short fingerprints of texts that differ in few bits where the texts differ little."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, parts, text_bytes, word_hashes
from tessera.sources.tables import read_table, written

BITS = 128
KEY_BITS = 32  # bits that two fingerprints must share at least before they are compared
BLOCK = 4096  # fingerprints of a bucket that are compared with as many others at a time
SALTS = 16
RANGE_ROWS = 10_000  # documents in a range of the id order
RANGES = 50_000
_TERMS = 1 << 15  # terms that vote at a time; their votes add up exactly


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of two 64-bit numbers per text.

    Terms are pairs of adjacent words (a single word if there is no other), with A-Z lower-cased.
    Each bit of a term's hash votes for or against that bit of the fingerprint; the weight of a
    term grows with the logarithm of its count.  A text without words gets 0.
    """
    found = []
    for part in parts(texts):
        words, bounds = word_hashes(*text_bytes(part))
        pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
        for begin, end in zip(bounds[:-1], bounds[1:]):
            terms, count = np.unique(pairs[begin:end - 1] if end - begin > 1 else words[begin:end], return_counts=True)
            weight = 2 * np.round(8 * (1 + np.log2(count)))
            weight[:1] += 1  # an odd total leaves no tie
            votes = np.zeros(BITS)
            for at in range(0, len(terms), _TERMS):
                some = terms[at:at + _TERMS]
                bits = np.unpackbits(np.stack([some, mix(some + np.uint64(1))], axis=1).view(np.uint8), axis=1)
                votes += weight[at:at + _TERMS].astype(np.float32) @ bits.astype(np.float32)
            found.append(np.packbits(2 * votes > weight.sum()).view(np.uint64))
    return np.stack(found) if found else np.zeros((0, 2), np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the weighted terms behind fingerprints, from 0 to 1."""
    return np.maximum(np.cos(np.pi * np.bitwise_count(a ^ b).sum(axis=-1) / BITS), 0)


def _tables(radius: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Cut a fingerprint into blocks so that two within ``radius`` agree in one of the combinations.

    Returns each block's mask (two 64-bit numbers) and the combinations.  Differing bits spoil at
    most ``radius`` blocks, and as many other blocks as give KEY_BITS make up a combination.
    """
    shared = next(m for m in range(1, BITS + 1) if m * (BITS // (radius + m)) >= KEY_BITS or m + radius == BITS)
    owner = np.arange(BITS) * (radius + shared) // BITS
    masks = np.packbits(owner == np.arange(radius + shared)[:, None], axis=1).view(np.uint64)
    return masks, list(combinations(range(radius + shared), shared))


def _neighbours(members: pa.Table, radius: int) -> pa.RecordBatch:
    """How many documents lie within ``radius`` of each fingerprint in another row of this pair of blocks."""
    masks, combined = _tables(radius)
    table, low, high = (members[c][0].as_py() for c in ("table", "low", "high"))
    prints = np.stack([members["left"].to_numpy(), members["right"].to_numpy()], axis=1).view(np.uint64)
    copies, block = members["copies"].to_numpy(), members["block"].to_numpy()
    near = np.zeros(len(prints), np.int64)
    ours, theirs = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for begin in range(0, len(ours), 256):
        rows = ours[begin:begin + 256]
        differ = prints[rows][:, None] ^ prints[theirs]
        i, j = np.nonzero(np.bitwise_count(differ).sum(axis=2, dtype=np.int16) <= radius)
        agree = (differ[i, j][:, None] & masks == 0).all(axis=2)
        # A pair counts in the first table where it meets, and once in a block compared with itself.
        new = ~np.any([agree[:, list(c)].all(axis=1) for c in combined[:table]] + [np.zeros(len(i), bool)], axis=0)
        i, j = rows[i[new]], theirs[j[new]]
        if low == high:
            i, j = i[i != j], j[i != j]
        else:
            np.add.at(near, j, copies[i])
        np.add.at(near, i, copies[j])
    some = np.flatnonzero(near)
    return pa.RecordBatch.from_arrays([pa.array(prints[some, 0].view(np.int64)), pa.array(prints[some, 1].view(np.int64)),
                                       pa.array(near[some])], ["left", "right", "near"])


def similar_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(left, right, near): for each fingerprint, the documents with another one within ``radius`` bits.

    ``prints`` has distinct fingerprints (left, right) and the number of documents with each
    (copies).  Fingerprints without such neighbours are absent.  Every fingerprint goes to one
    bucket per table, keyed by a combination of its blocks; buckets are compared in pairs of
    blocks of bounded size, and only sums leave a task.
    """
    masks, combined = _tables(radius)
    signed = masks.view(np.int64)
    keys = [F.struct(F.lit(t).alias("table"), F.xxhash64(
        F.col("left").bitwiseAND(F.lit(int(np.bitwise_or.reduce(signed[list(c), 0])))),
        F.col("right").bitwiseAND(F.lit(int(np.bitwise_or.reduce(signed[list(c), 1]))))).alias("key"))
        for t, c in enumerate(combined)]
    places = prints.select("left", "right", "copies", F.inline(F.array(*keys)))
    shared = (places.groupBy("table", "key").count().where("count > 1")
              .select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = (places.join(shared, ["table", "key"])
               .withColumn("block", F.pmod(F.xxhash64("left", "right"), "blocks").cast("int"))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("table", "key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                       "block", "left", "right", "copies"))
    cell = ["table", "key", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            numbers = np.stack([held[c].to_numpy() for c in cell])
            cuts = [0, *(np.flatnonzero((numbers[:, 1:] != numbers[:, :-1]).any(axis=0)) + 1).tolist()]
            for begin, end in zip(cuts, cuts[1:]):
                yield _neighbours(held.slice(begin, end - begin), radius)
            held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield _neighbours(held, radius)

    return (members.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "left long, right long, near long")
            .groupBy("left", "right").agg(F.sum("near").alias("near")))


def with_similar(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Add n_similar to ``docs`` with fingerprints (left, right): the other rows within ``radius`` bits.

    Null fingerprints have none.  However many rows share a fingerprint, they are counted within
    tasks first and meet their number in SALTS places.
    """
    prints = written(docs.where("left is not null and right is not null")
                     .groupBy("left", "right").agg(F.count("*").alias("copies")), "fingerprints")
    found = (prints.join(similar_counts(prints, radius), ["left", "right"], "left")
             .withColumn("n_similar", F.col("copies") - 1 + F.coalesce("near", F.lit(0))).where("n_similar > 0")
             .select("left", "right", "n_similar", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    dealt = docs.withColumn("salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
    return (dealt.join(found, ["left", "right", "salt"], "left").drop("salt")
            .withColumn("n_similar", F.coalesce("n_similar", F.lit(0))))


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, left, right) for each row of ``docs``, which needs ``doc_id`` and ``text``.

    Equal texts get equal fingerprints; null counts as an empty text.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch.column(1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints[:, 0]), pa.array(prints[:, 1])],
                                             ["doc_id", "left", "right"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, left long, right long")


def _in_id_order(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) into partitions by ranges of ids.  Returns (doc_id, text, extra), sorted.

    Each partition ends with the row that follows its last one, marked as extra: the first row of
    the next range, and after the last range the first row of all.  Null ids count as the largest.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"))
    ranges = min(docs.count() // RANGE_ROWS + 1, RANGES)
    ids = docs.select("order").repartitionByRange(ranges, "order").groupBy(F.spark_partition_id()).agg(F.min("order"))
    firsts = np.sort(np.array([row[1] for row in ids.collect()], np.int64))  # at most RANGES numbers

    @F.pandas_udf("array<struct<range: int, extra: boolean>>")
    def places(order: pd.Series) -> pd.Series:
        at = np.searchsorted(firsts, order.to_numpy(), "right") - 1
        return pd.Series([[(i, False), ((i or len(firsts)) - 1, True)] if firsts[i] == id else [(i, False)]
                          for i, id in zip(at.tolist(), order)])

    return (docs.select("*", F.inline(places("order"))).repartitionById(max(len(firsts), 1), "range")
            .sortWithinPartitions("extra", "order", "text").select("doc_id", "text", "extra"))


def _hex(prints: np.ndarray) -> list[str]:
    return [f"{left:016x}{right:016x}" for left, right in prints.tolist()]


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited one, and with the next text in the order of ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null counts as an empty text.
    In the edited text, the start of the next document (after the last: of the first) takes the place
    of the text's second half.  Rows that share an id follow each other in the order of their texts,
    and null ids come last.

    Returns one row per input row: doc_id, n_chars, edited_sha256, left and right (the fingerprint as
    numbers), fingerprint, edited_fingerprint, near_edited and near_next (likeness, 0 to 1).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            begin = 0
            for part in parts(batch.column(1)):
                rows = pa.Table.from_batches([batch.slice(begin, len(part))])
                begin += len(part)
                rows = rows if held is None else pa.concat_tables([held, rows])
                held = rows.slice(len(rows) - 1)
                column = rows["text"].combine_chunks().fill_null("")
                texts = column.to_pylist()
                edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, texts[1:])]
                prints, changed = fingerprints(column), fingerprints(pa.array(edited, pa.large_string()))
                yield from pa.table({
                    "doc_id": rows["doc_id"][:-1], "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                    "edited_sha256": pa.array([sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    "left": prints[:-1, 0].view(np.int64), "right": prints[:-1, 1].view(np.int64),
                    "fingerprint": pa.array(_hex(prints[:-1]), pa.string()),
                    "edited_fingerprint": pa.array(_hex(changed), pa.string()),
                    "near_edited": likeness(prints[:-1], changed), "near_next": likeness(prints[:-1], prints[1:]),
                }).filter(pc.invert(rows["extra"][:-1])).to_batches()

    return _in_id_order(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, left long, right long, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edited text, and how many others lie near."""
    found = written(edited_fingerprints(read_table(spark, data_dir, "documents")), "edited-fingerprints")
    return with_similar(found).drop("left", "right")
