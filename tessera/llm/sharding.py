"""Placement of documents on shards by a lookup table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SLOTS = 65_537  # prime, so that every step visits all slots
SHARDS = 64


def _text_hash(text: str, seed: int) -> int:
    value = seed
    for byte in text.encode():
        value = (value ^ byte) * 0x100000001B3 % 2**64
    value ^= value >> 33
    return value * 0xFF51AFD7ED558CCD % 2**64 >> 16


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard (as its position in ``shards``) of each slot.

    Every shard prefers the slots in an order of its own: a start and a step, both drawn
    from its name.  The shards take turns, each claiming the first free slot in its order,
    until no slot is free.  Slot counts differ by one at most, and when a shard leaves, few
    slots change hands besides its own.  ``slots`` must be a prime above the shard count.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shard names must be distinct, and between 1 and the number of slots")
    at = [_text_hash(s, 0xCBF29CE484222325) % slots for s in shards]
    step = [_text_hash(s, 0x84222325CBF29CE4) % (slots - 1) + 1 for s in shards]
    table = np.full(slots, -1, np.int32)
    for claim in range(slots):
        shard = claim % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by the value of its column ``key``.

    Rows with equal keys share a shard; a null key counts as a value of its own.  Existing
    columns named slot or shard are replaced.  The broadcast table has ``slots`` small rows.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots).tolist())],
        "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(rows: DataFrame, path: str, files: int = 8) -> None:
    """Write placed rows as one folder per shard, each filled by up to ``files`` tasks."""
    part = F.pmod(F.hash("slot"), F.lit(files))
    rows.repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 64 named shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return place(docs, "doc_id", [f"shard-{n:03d}" for n in range(SHARDS)]).select("doc_id", "slot", "shard")
