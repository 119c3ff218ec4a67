"""How far the word use of the sources of a language lies apart, in exact whole numbers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.attach import attach_groups
from tessera.sources.tables import read_table, written

SCALE = 1_000_000_000  # shares are counted in billionths
SOURCES = 64  # sources in a block of a matrix product
SALTS = 16  # tasks among which the terms of one product are dealt
_LEVELS = 1024  # indicator columns multiplied at a time
_TERMS = 1 << 13  # terms multiplied at a time
_HELD = 200_000  # counts that a task holds before it passes them on

# ASCII letters, lower-cased, and all bytes of other characters make up terms; the rest separates them.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _task_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of terms and documents with them, added up within tasks."""

    def rows(found: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in found.items():
            holding = holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(terms)), pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([holding[term] for term in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, text in zip(keys, batch.column(2)):
                terms = Counter(bytes(text.as_buffer() or b"").translate(_LETTERS).split())
                found[key].update(terms)
                holders[key].update(terms.keys())
            if sum(map(len, found.values())) > _HELD:
                yield from rows(found, holders)
                found, holders = defaultdict(Counter), defaultdict(Counter)
        yield from rows(found, holders)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / total), exact for any counts."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                      total.cast("decimal(20,0)"))


def _distance(share: Column, other: Column) -> Column:
    return F.call_function("div", (share - other) * (share - other), other)


def _joint_values(shares: np.ndarray) -> np.ndarray:
    """Sum over the terms (rows) of the distance between the shares of every two sources (columns).

    Each source's distinct shares, one per count level, get an indicator column.  The product of
    the indicators with their transpose holds, for any two sources, how many terms have each
    combination of levels, so every combination is priced once.
    """
    levels, places = zip(*(np.unique(column, return_inverse=True) for column in shares.T))
    width = sum(map(len, levels))
    if width > max(_LEVELS, 2 * shares.shape[1]) and len(shares) > 1:
        middle = len(shares) // 2
        return _joint_values(shares[:middle]) + _joint_values(shares[middle:])
    starts = np.cumsum([0, *map(len, levels)])[:-1]
    indicators = np.zeros((len(shares), width), np.float32)  # exact, since a product counts at most _TERMS
    indicators[np.arange(len(shares))[:, None], np.stack(places, axis=1) + starts] = 1
    joint = indicators.T @ indicators
    row, column = np.nonzero(joint)
    share, source = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    p, q = share[row], share[column]
    values = np.zeros((len(levels), len(levels)), np.int64)
    np.add.at(values, (source[row], source[column]), (p - q) * (p - q) // q * joint[row, column].astype(np.int64))
    return values


def _products(cells: DataFrame) -> DataFrame:
    """(lang, source, other, value, absent, terms) of each cell's sources.

    ``cells`` is sorted by cell (lang, low, high, salt), and within it by (n, term).  The rows
    without a term come first and give the share of each source (at) for terms that it lacks.
    """
    keys = ["lang", "low", "high", "salt"]

    def changes(column: pa.Array) -> np.ndarray:
        same = pc.equal(column[1:], column[:-1]).fill_null(False)
        return ~same.to_numpy(zero_copy_only=False)

    class Cell:
        def __init__(self, lang: str, low: int, high: int, _salt: int):
            self.lang, self.apart = lang, low != high
            self.at, self.absent = np.zeros(0, np.int64), np.zeros(0, np.int64)
            self.values, self.terms = 0, 0

        def add(self, rows: pa.Table) -> None:
            """Take whole terms, or rows that name sources."""
            at, share = rows["at"].to_numpy(), rows["share"].to_numpy()
            named = rows["term"].is_null().to_numpy()
            if named.any():
                order = np.argsort(np.append(self.at, at[named]))
                self.at = np.append(self.at, at[named])[order]
                self.absent = np.append(self.absent, share[named])[order]
            rows = rows.filter(pa.array(~named))
            if not len(rows):
                return
            first = np.append(True, changes(rows["term"].combine_chunks()))
            term = np.cumsum(first) - 1
            shares = np.tile(self.absent, (term[-1] + 1, 1))
            shares[term, np.searchsorted(self.at, at[~named])] = share[~named]
            for begin in range(0, len(shares), _TERMS):
                self.values = self.values + _joint_values(shares[begin:begin + _TERMS])
            self.terms += len(shares)

        def result(self) -> pa.RecordBatch:
            values = self.values if self.terms else np.zeros((len(self.at), len(self.at)), np.int64)
            # Sources of one block meet in a cell of their own.
            block = self.at // SOURCES
            row, column = np.nonzero((block[:, None] != block) == self.apart)
            p, q = self.absent[row], self.absent[column]
            return pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(self.lang, pa.string()), len(row)), pa.array(self.at[row]), pa.array(self.at[column]),
                 pa.array(values[row, column]), pa.array((p - q) * (p - q) // q),
                 pa.repeat(pa.scalar(self.terms, pa.int64()), len(row))],
                ["lang", "source", "other", "value", "absent", "terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, key = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            columns = [held[k].combine_chunks() for k in keys]
            new_cell = np.logical_or.reduce([changes(c) for c in columns])
            new_term = changes(held["term"].combine_chunks()) | new_cell
            cuts = np.flatnonzero(new_term) + 1
            whole = int(cuts[-1]) if len(cuts) else 0  # the last term may go on in the next batch
            bounds = [0, *(c for c in (np.flatnonzero(new_cell) + 1).tolist() if c < whole), whole]
            for begin, end in zip(bounds, bounds[1:]):
                if begin < end:
                    here = tuple(c[begin].as_py() for c in columns)
                    if here != key:
                        if cell:
                            yield cell.result()
                        cell, key = Cell(*here), here
                    cell.add(held.slice(begin, end - begin))
            held = held.slice(whole)
        if held is not None:
            here = tuple(held[k][0].as_py() for k in keys)
            if here != key:
                if cell:
                    yield cell.result()
                cell = Cell(*here)
            cell.add(held)
            yield cell.result()

    return cells.mapInArrow(run, "lang string, source long, other long, value long, absent long, terms long")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the term shares of the sources of every language.

    ``docs`` needs ``text``, ``lang`` and ``source``; null counts as '' in each, and other columns
    are ignored.  Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.  A
    language keeps the terms found in at least ``least_docs`` of its documents.  A group's share of a
    term is 1 + floor(10**9 * (count + 1) / (all its counts + number of kept terms)), and a share p
    lies floor((p - q)**2 / q) from a share q.

    Returns (lang, source, part, item, value, rank), ranked within source and part by falling value:
    * part 'pair': each other source of the language, with the distances from it summed over all terms;
    * part 'term': the ``top`` terms that the source uses more than its language does.
    A source without kept terms still has its pairs; a language without any has value 0 in them.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = _task_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(counts.groupBy("lang", "term")
                   .agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= least_docs).select("lang", "term", "lang_n", "uses"), "kept-terms")
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (docs.select("lang", "source").distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", place.cast("long").alias("at"), F.coalesce("kept", F.lit(0)).alias("kept"),
                      F.coalesce("total", F.lit(0)).alias("total"), "lang_total"))
    groups = written(groups, "term-groups")
    shares = attach_groups(uses, groups, ["lang", "source"]).select(
        "lang", "source", "term", "at", F.col("lang_n").alias("n"), _share(F.col("n"), F.col("total") + F.col("kept")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total") + F.col("kept")).alias("lang_share"))
    shares = written(shares, "term-shares")

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    terms = ranked(shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _distance(F.col("share"), F.col("lang_share")).alias("value"))).where(F.col("rank") <= top)

    # Two blocks of sources meet in a cell; a term is in the cells of each block that uses it.
    block = F.floor(F.col("at") / SOURCES).cast("int")
    blocks = groups.groupBy("lang").agg((F.max(block) + 1).alias("blocks"))
    salt = F.pmod(F.xxhash64("term"), F.lit(SALTS)).cast("int")
    used = attach_groups(shares.select("lang", "term", "n", "at", "share"), blocks, ["lang"])
    named = (groups.where("kept > 0").join(blocks, "lang").select(
        "lang", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "at",
        _share(F.lit(0), F.col("total") + F.col("kept")).alias("share"), "blocks",
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    cells = (used.withColumn("salt", salt).unionByName(named).withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "salt",
                     "n", "term", "at", "share"))
    keys = ["lang", "low", "high", "salt"]
    found = _products(cells.repartition(*keys).sortWithinPartitions(*keys, "n", F.col("term").asc_nulls_first()))
    own = groups.select("lang", "at", "source", "kept")
    found = found.groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"), F.sum("terms").alias("terms"), F.max("absent").alias("absent"))
    pairs = (own.join(own.select("lang", F.col("at").alias("other"), F.col("source").alias("item")), "lang")
             .where("at <> other")
             .join(found.withColumnRenamed("source", "at"), ["lang", "at", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.col("value") + (F.col("kept") - F.col("terms")) * F.col("absent"), F.lit(0)).alias("value")))
    return ranked(pairs).unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
